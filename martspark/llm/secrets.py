"""Secrets in text: known forms by pattern, others by how random they look.

Passwords and tokens in assignments, access keys and long hexadecimal strings
are found by their form.  For every other long run of key characters, two
character Markov models are compared, one trained on secrets found by form and
one on the ordinary words and identifiers of the same texts.  A run is reported
if the mean log-likelihood ratio of its character pairs is high enough.
All of it runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Forms of secrets, in the order in which spans with the same start are listed.
ASSIGN = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: Characters of keys; any other character ends a run.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """All matches as an array of structs start, kind, end and value, in code points.

    The text between matches and the matches themselves add up to the
    positions.  ``value`` is the given group, of at least ``least`` characters.
    """
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    parts = F.struct(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def place(parts: Column) -> Column:
        def step(done: Column, at: Column) -> Column:
            start = done["end"] + F.length(parts["between"][at])
            end = start + F.length(parts["found"][at])
            span = F.struct(
                start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), parts["value"][at].alias("value")
            )
            return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(parts["found"]) - 1),
            F.struct(F.lit(0).alias("end"), empty.alias("spans")),
            step,
            lambda done: F.filter(done["spans"], lambda span: F.length(span["value"]) >= least),
        )

    return F.when(text.rlike(pattern), _let(parts, place)).otherwise(empty)


def _known(text: Column) -> Column:
    """Secrets found by their form, sorted by start and kind."""
    return F.array_sort(
        F.concat(_spans(text, ASSIGN, 0, 2, 6), _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    )


def fit_secret_model(documents: DataFrame, rows: int = 10_000, prior: float = 0.5) -> list[float]:
    """The log-likelihood ratio of every pair of characters, secret against ordinary text.

    The samples come from the ``rows`` documents (columns doc_id and text) with
    the smallest hashes: their secrets of known form, and all their other runs
    of six or more key characters.  ``prior`` is added to the count of each
    pair: evenly for secrets, and by the second character for ordinary text.  Entry ``i * len(ALPHABET) + j`` is
    for character ``i`` followed by ``j``.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    text = F.coalesce("text", F.lit(""))
    # At most `rows` ids, so this side fits on every executor.
    sample = documents.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id")
    secret = sample.select(F.explode(F.transform(_known(F.col("text")), lambda s: s["value"])).alias("run"))
    hidden = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    ordinary = sample.select(F.explode(F.regexp_extract_all(hidden, F.lit(WORD), F.lit(0))).alias("run"))
    runs = secret.withColumn("secret", F.lit(1)).union(ordinary.withColumn("secret", F.lit(0)))
    pairs = (
        runs.groupBy("run", "secret").count()
        .select("secret", "count", F.explode(F.sequence(F.lit(1), F.length("run") - 1)).alias("at"), "run")
        .groupBy("secret", F.expr("substring(run, at, 2)").alias("pair"))
        .agg(F.sum("count").alias("n"))
    )
    size = len(ALPHABET)
    counts = [[prior] * (size * size) for _ in range(2)]
    # One row for each kind and pair of characters.
    for row in pairs.collect():
        first, second = (ALPHABET.find(c) for c in row.pair)
        if first >= 0 and second >= 0:
            counts[row.secret][first * size + second] += row.n
    # Ordinary text is known by its letters: an unseen pair is as likely there as its second character.
    seen = [sum(counts[0][second::size]) for second in range(size)]
    for at in range(size * size):
        counts[0][at] += prior * size * (seen[at % size] / sum(seen)) - prior
    ratios = []
    for first in range(size):
        part = slice(first * size, (first + 1) * size)
        totals = [sum(kind[part]) for kind in counts]
        ratios += [
            math.log(s / totals[1]) - math.log(o / totals[0])
            for o, s in zip(counts[0][part], counts[1][part], strict=True)
        ]
    return ratios


def randomness(run: Column, model: list[float]) -> Column:
    """The mean log-likelihood ratio of a run's character pairs; above 0 for likelier secret."""
    table = F.split(F.lit(",".join(f"{ratio:.3f}" for ratio in model)), ",").cast("array<double>")
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    def total(codes: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.size(codes) - 1),
            F.lit(0.0),
            lambda sum_, at: sum_ + table[codes[at - 1] * len(ALPHABET) + codes[at]],
            lambda sum_: sum_ / (F.size(codes) - 1),
        )

    return _let(codes, total)


def find_secrets(documents: DataFrame, model: list[float], text: str = "text", least: float = 2.5) -> DataFrame:
    """``documents`` with an array column ``secrets``: start, kind, end and value of each.

    Positions count code points, the end is exclusive, and ``kind`` is an index
    into ``KINDS``.  Spans are sorted by start, then kind.  Runs of 20 or more
    key characters outside the known forms are added if :func:`randomness` is
    at least ``least``.  A null text counts as empty; a column named
    ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    random = F.filter(_spans(whole, RUN, 3), lambda run: randomness(run["value"], model) >= least)

    def both(found: Column) -> Column:
        apart = F.filter(
            found["random"],
            lambda run: ~F.exists(
                found["known"], lambda span: (span["start"] < run["end"]) & (run["start"] < span["end"])
            ),
        )
        return F.array_sort(F.concat(found["known"], apart))

    found = F.struct(_known(whole).alias("known"), random.alias("random"))
    return documents.withColumn("secrets", _let(found, both))


def span_list(secrets: Column) -> Column:
    """Spans as text, such as ``assign:10:42,hex:18:42``."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(secrets, lambda span: F.concat_ws(":", kinds[span["kind"]], span["start"], span["end"])), ","
    )
