"""Toxic passages and document scores by maximum-scoring segment search.

Every word has a log-odds weight: how much likelier it is in toxic text than
in clean text, shrunk by a Dirichlet prior built from all labelled text.  A
word that is too rare to be judged takes the weight of its opening letters.
One linear scan finds every passage whose weights add up to a maximum that no
longer or shorter passage beats.  The best passage of a document is compared
with the best passages of clean documents of its length, which follow an
extreme-value law, and that surprise becomes a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.llm.logistic import apply_logistic, fit_logistic
from martspark.llm.tokens import ALPHANUMERIC, Chunk, chunks, mix

#: Letters at the start of a word that are weighed besides the whole word; 0 is the whole word.
STEMS = (0, 7, 6, 5)
EULER = 0.5772156649


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word units, by hash, and how scores become probabilities."""

    units: dict[int, np.ndarray]  # stem length -> sorted hashes
    weights: dict[int, np.ndarray]
    drift: float
    scale: float  # of the extreme-value law of clean documents
    place: float
    logistic: np.ndarray


def _units(chunk: Chunk) -> dict[int, np.ndarray]:
    """Per stem length, a hash for every word; 0 where the word has no more letters than that."""
    whole = chunk.hashes()
    letter = (chunk.data & 0xC0) != 0x80
    places = np.append(np.flatnonzero(letter), len(chunk.data))
    counted = np.concatenate([[0], np.cumsum(letter)])
    begin, end = counted[chunk.starts], counted[chunk.ends]
    out = {0: whole}
    for stem in STEMS[1:]:
        longer = end - begin > stem
        stop = places[np.where(longer, begin + stem, begin)]
        out[stem] = np.where(longer, chunk.hashes(stop), np.uint64(0))
    return out


def word_scores(chunk: Chunk, model: ToxicityModel) -> np.ndarray:
    """The weight of every word, from the longest unit that the model knows, less the drift.

    A word that repeats the one before it adds nothing.
    """
    scores = np.zeros(len(chunk.starts))
    open_words = np.ones(len(scores), bool)
    units = _units(chunk)
    open_words[1:] = units[0][1:] != units[0][:-1]
    for stem, hashes in units.items():
        known = model.units[stem]
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = open_words & (known[at] == hashes)
            scores[found] = model.weights[stem][at[found]]
            open_words &= ~found
    return scores - model.drift


def maximal_segments(scores: np.ndarray | list[float]) -> list[tuple[int, int, float]]:
    """Every maximal-scoring run of words as (first, last + 1, score), in one linear scan."""
    scores = np.asarray(scores, float)
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    for at in np.flatnonzero(scores > 0):
        first, end, before, after = int(at), int(at) + 1, sums[at], sums[at + 1]
        while True:
            link = len(kept) - 1
            while link >= 0 and kept[link][2] >= before:
                link = kept[link][4]
            if link < 0 or kept[link][3] >= after:
                kept.append((first, end, before, after, link))
                break
            first, before = kept[link][0], kept[link][2]
            del kept[link:]
    return [(first, end, float(after - before)) for first, end, before, after, _ in kept]


def _surprise(best: np.ndarray, words: np.ndarray, scale: float, place: float) -> np.ndarray:
    """Minus the log-probability that clean text of this length has so good a passage."""
    reduced = (best - place) / scale - np.log(np.maximum(words, 1))
    return -np.log(np.maximum(-np.expm1(-np.exp(-np.clip(reduced, -30, 30))), 1e-300))


def _scan(texts: pa.Array, model: ToxicityModel):
    """For each text, its number of words and its maximal segments."""
    for chunk in chunks(pc.utf8_lower(pc.fill_null(texts, "")), ALPHANUMERIC):
        scores = word_scores(chunk, model)
        hot = np.concatenate([[0], np.cumsum(scores > 0)])[chunk.first]
        for row in range(len(chunk)):
            first, end = chunk.first[row], chunk.first[row + 1]
            yield end - first, maximal_segments(scores[first:end]) if hot[row + 1] > hot[row] else []


def count_units(labelled: DataFrame) -> DataFrame:
    """How many toxic and how many clean labelled texts hold each word unit.

    Takes columns text and label.  Returns stem, unit, toxic, clean.
    """

    def count(batches):
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            row = 0
            for chunk in chunks(pc.utf8_lower(batch.column("text")), ALPHANUMERIC):
                texts = chunk.owners()
                toxic = label[row : row + len(chunk)][texts] == 1
                row += len(chunk)
                for stem, hashes in _units(chunk).items():
                    _, once = np.unique(hashes + mix(texts.astype(np.uint64)), return_index=True)
                    units, at = np.unique(hashes[once], return_inverse=True)
                    found = np.bincount(at, toxic[once], len(units)), np.bincount(at, ~toxic[once], len(units))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(units), stem, np.int32)), pa.array(units.view(np.int64))]
                        + [pa.array(x.astype(np.int64)) for x in found],
                        ["stem", "unit", "toxic", "clean"],
                    )

    counted = labelled.select("text", "label").mapInArrow(
        count, "stem int, unit long, toxic long, clean long"
    )
    return (
        counted.filter("unit != 0").groupBy("stem", "unit")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def fit_toxicity(
    labelled: DataFrame,
    prior: float = 2.0,
    certainty: float = 4.0,
    units: int = 50_000,
    drift: float = 0.3,
) -> ToxicityModel:
    """Learn from labelled texts (columns text and label, 1 for toxic).

    ``prior`` is the weight, in words, of the prior that pulls each unit to
    its share in all labelled text.  Units whose log-odds lie at least
    ``certainty`` standard errors from 0 enter the model, the ``units`` surest
    of them; every other word has log-odds 0.  The model's size is bounded by
    ``units``, so it can be sent to every executor.  Without any labelled
    text nothing speaks for toxicity, and every document gets a score near 0.
    """
    counts = count_units(labelled)
    totals = {
        row.stem: (row.toxic, row.clean)
        for row in counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()
    }
    pairs = [F.lit(x) for stem, (toxic, clean) in totals.items() for x in (stem, F.array(F.lit(float(toxic)), F.lit(float(clean))))]
    known: dict[int, list] = {stem: [] for stem in STEMS}
    if totals:
        total = F.create_map(*pairs)[F.col("stem")]
        share = total[0] / (total[0] + total[1])
        both = F.col("toxic") + F.col("clean")
        odds = F.log(
            (F.col("toxic") + prior * share) / (F.col("clean") + prior * (1 - share)) * (1 - share) / share
        )
        gain = [
            F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (both * part))).otherwise(0.0)
            for seen, part in (("toxic", share), ("clean", 1 - share))
        ]
        sure = F.sqrt(F.greatest(2 * (gain[0] + gain[1]), F.lit(0.0)))
        surest = (
            counts.select("stem", "unit", odds.alias("odds"), sure.alias("sure"))
            .filter(F.col("sure") >= certainty).orderBy(F.desc("sure"), "stem", "unit").limit(units)
        )
        for row in surest.collect():
            known[row.stem].append((row.unit, row.odds))
    hashes, weights = {}, {}
    for stem, rows in known.items():
        unit = np.array([u for u, _ in rows], np.int64).view(np.uint64)
        order = np.argsort(unit)
        hashes[stem], weights[stem] = unit[order], np.array([w for _, w in rows], float)[order]
    model = ToxicityModel(hashes, weights, drift, 1.0, 0.0, np.array([0.0, -30.0]))

    @F.arrow_udf("struct<words:long,best:double>")
    def best_passage(texts: pa.Array) -> pa.Array:
        rows = [(n, max((s for *_, s in found), default=0.0)) for n, found in _scan(texts, model)]
        return pa.StructArray.from_arrays(
            [pa.array([int(n) for n, _ in rows], pa.int64()), pa.array([b for _, b in rows], pa.float64())],
            ["words", "best"],
        )

    # One short row per labelled text.
    seen = labelled.select(best_passage("text").alias("found"), "label").select("found.*", "label").collect()
    if not seen:
        return model
    words, best, label = (np.array(x, float) for x in zip(*seen, strict=True))
    clean = label == 0
    scale = place = 0.0
    if clean.any():
        scale = float(np.std(best[clean])) * np.sqrt(6) / np.pi
    scale = max(scale, 0.25)
    if clean.any():
        place = float(np.mean(best[clean] - scale * np.log(np.maximum(words[clean], 1)))) - EULER * scale
    surprise = _surprise(best, words, scale, place)
    return ToxicityModel(hashes, weights, drift, scale, place, fit_logistic(surprise[:, None], label))


def toxicity(text, model: ToxicityModel, significance: float = 0.01):
    """A column with each text's score and its significant toxic passages.

    The column is a struct of ``score`` (0 to 1, higher for likelier toxic)
    and ``passages``, the maximal segments that clean text of that length
    holds with a probability of at most ``significance``: first word, number
    of words and score, in order.  Null, empty and wordless texts have no
    passage and the lowest score.
    """
    passage = pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("struct<score:double,passages:array<struct<first_word:long,words:long,score:double>>>")
    def judge(texts: pa.Array) -> pa.Array:
        words, best, passages = [], [], []
        for n, found in _scan(texts, model):
            words.append(n)
            best.append(max((s for *_, s in found), default=0.0))
            if found:
                sure = _surprise(np.array([s for *_, s in found]), np.array([n]), model.scale, model.place)
                found = [x for x, y in zip(found, sure, strict=True) if y >= -np.log(significance)]
            passages.append([{"first_word": a, "words": b - a, "score": s} for a, b, s in found])
        surprise = _surprise(np.array(best, float), np.array(words, float), model.scale, model.place)
        return pa.StructArray.from_arrays(
            [pa.array(apply_logistic(surprise[:, None], model.logistic)), pa.array(passages, pa.list_(passage))],
            ["score", "passages"],
        )

    return judge(text)
