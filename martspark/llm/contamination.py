"""Benchmark passages in documents, found by winnowing.

Every benchmark item is cut into windows of ``WINDOW`` words.  A document word
is hit if it stands inside any occurrence of a window.  Winnowing keeps, of
every run of ``SPAN`` consecutive k-gram hashes, the smallest; a passage of
``WINDOW`` words holds such a run whole, so document and item always keep a
common hash there.  Kept hashes that match are extended word by word to the
whole shared passage, and shorter ones are dropped, so the result is exact.
Items of fewer words than a window are one window of their own length, which
is looked for whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.llm.tokens import ALPHANUMERIC, Chunk, chunks, grams, mix

WINDOW = 13
GRAM = 6
SPAN = WINDOW - GRAM + 1


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash of every ``SPAN`` consecutive ones; ties all stay."""
    count = len(hashes) - SPAN + 1
    if count <= 0:
        return np.arange(len(hashes))
    least = hashes[:count].copy()
    for at in range(1, SPAN):
        np.minimum(least, hashes[at : at + count], out=least)
    kept = np.zeros(len(hashes), bool)
    for at in range(SPAN):
        kept[at : at + count] |= hashes[at : at + count] == least
    return np.flatnonzero(kept)


class Passages:
    """The benchmark items of one block, ready for looking up."""

    def __init__(self, ids: list[str], texts: list[str]):
        parts = list(chunks(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True))
        self.ids = np.array(ids, object)
        self.words = np.concatenate([c.hashes() for c in parts] or [np.zeros(0, np.uint64)])
        sizes = np.concatenate([np.diff(c.first) for c in parts] or [np.zeros(0, int)])
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        prints, places = [], []
        for begin, end in zip(self.begins[sizes >= WINDOW], self.ends[sizes >= WINDOW], strict=True):
            found = mix(grams(self.words[begin:end], GRAM))
            kept = winnow(found)
            prints.append(found[kept])
            places.append(begin + kept)
        self.prints, self.places = self._sorted(prints, places)
        self.short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < WINDOW)]):
            begins = self.begins[sizes == size]
            whole = [mix(grams(self.words[b : b + size], size)) for b in begins]
            self.short[int(size)] = self._sorted(whole, [np.array([b]) for b in begins])

    @staticmethod
    def _sorted(prints: list, places: list) -> tuple[np.ndarray, np.ndarray]:
        if not prints:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        prints, places = np.concatenate(prints), np.concatenate(places)
        order = np.argsort(prints, kind="stable")
        return prints[order], places[order]

    def item(self, place: np.ndarray) -> np.ndarray:
        """The item that holds each of these word positions."""
        return np.searchsorted(self.ends, place, side="right")


def _lookup(hashes: np.ndarray, prints: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a position in ``hashes`` and a place of the same print."""
    low = np.searchsorted(prints, hashes)
    near = np.flatnonzero(prints[np.minimum(low, len(prints) - 1)] == hashes)
    low = low[near]
    many = np.searchsorted(prints, hashes[near], side="right") - low
    at = np.repeat(near, many)
    offset = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
    return at, places[np.repeat(low, many) + offset]


def _reach(a: np.ndarray, b: np.ndarray, at: np.ndarray, place: np.ndarray, low, high, step: int):
    """How many further words agree from ``at`` and ``place`` on in the direction of ``step``."""
    reach = np.zeros(len(at), np.int64)
    (first_a, first_b), (end_a, end_b) = low, high
    going = np.arange(len(at))
    while len(going):
        x, y = at[going] + step * (reach[going] + 1), place[going] + step * (reach[going] + 1)
        inside = (x >= first_a[going]) & (x < end_a[going]) & (y >= first_b[going]) & (y < end_b[going])
        going, x, y = going[inside], x[inside], y[inside]
        going = going[a[x] == b[y]]
        reach[going] += 1
    return reach


def _shared(chunk: Chunk, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shared passages as (text, item, first word, end), words counted over the whole chunk."""
    words, owners = chunk.hashes(), chunk.owners()
    found = [np.zeros((4, 0), np.int64)]
    if len(passages.prints) and len(words) >= GRAM:
        hashes = mix(grams(words, GRAM))
        kept = winnow(hashes)
        at, place = _lookup(hashes[kept], passages.prints, passages.places)
        at = kept[at]
        text, item = owners[at], passages.item(place)
        # A passage is matched once for each diagonal and each gap in it.
        low = (chunk.first[text], passages.begins[item])
        high = (chunk.first[text + 1], passages.ends[item])
        same = words[at] == passages.words[place]
        at, place, text, item = at[same], place[same], text[same], item[same]
        low, high = tuple(x[same] for x in low), tuple(x[same] for x in high)
        begin = at - _reach(words, passages.words, at, place, low, high, -1)
        end = at + 1 + _reach(words, passages.words, at, place, low, high, 1)
        long = end - begin >= WINDOW
        found.append(np.stack([text, item, begin, end])[:, long])
    for size, (prints, places) in passages.short.items():
        if len(words) < size:
            continue
        at, place = _lookup(mix(grams(words, size)), prints, places)
        whole = owners[at] == owners[at + size - 1]
        at, place = at[whole], place[whole]
        found.append(np.stack([owners[at], passages.item(place), at, at + size]))
    return tuple(np.concatenate(found, axis=1))


_FOUND = "struct<n_words:long,spans:array<long>,items:array<string>>"


def _scanner(passages: Passages):
    """A function from text to its number of words, hit spans and items found."""

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        n_words, spans, items = [], [], []
        for chunk in chunks(texts, ALPHANUMERIC, lower=True):
            text, item, begin, end = _shared(chunk, passages)
            base = len(n_words)
            n_words += np.diff(chunk.first).tolist()
            spans += [[] for _ in range(len(chunk))]
            items += [[] for _ in range(len(chunk))]
            order = np.unique(np.stack([text, begin, end]), axis=1)
            for row, first, last in zip(*order.tolist(), strict=True):
                own = spans[base + row]
                first, last = first - int(chunk.first[row]), last - int(chunk.first[row])
                if own and first <= own[-1]:
                    own[-1] = max(own[-1], last)
                else:
                    own += [first, last]
            for row, which in zip(*np.unique(np.stack([text, item]), axis=1).tolist(), strict=True):
                if passages.ids[which] is not None:
                    items[base + row].append(passages.ids[which])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "spans", "items"],
        )

    return scan


def _summary():
    """A function from spans and items to the words hit, the distinct items and their digest."""

    @F.arrow_udf("struct<n_hit:long,items:array<string>,digest:string>")
    def sum_up(spans: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for own, names in zip(spans.to_pylist(), items.to_pylist(), strict=True):
            hit = reach = 0
            for begin, end in sorted(zip(own[::2], own[1::2], strict=True)):
                hit += max(0, end - max(begin, reach))
                reach = max(reach, end)
            names = sorted(set(names))
            digest = hashlib.sha256(",".join(names).encode()).hexdigest()
            out.append({"n_hit": hit, "items": names, "digest": digest})
        kind = [("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("digest", pa.string())]
        return pa.array(out, pa.struct(kind))

    return sum_up


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Passages]:
    """The benchmark in blocks of about ``block_chars`` characters, each fetched by itself."""
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
        .filter("text is not null")
    )
    chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    count = max(1, -(-chars // block_chars))
    for block in range(count):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        yield Passages([row.item_id for row in rows], [row.text for row in rows])


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    into: str = "contamination",
    block_chars: int = 32_000_000,
) -> DataFrame:
    """``documents`` with a struct column ``into`` on the benchmark passages in their text.

    Its fields are ``n_words``, ``n_hit`` (words inside a shared window),
    ``items`` (ids of the items found, as sorted text), ``digest`` (SHA-256 of
    these ids joined by commas) and ``contaminated``: some words are hit, and
    at least one in twenty.  Words are runs of letters, digits and characters
    beyond ASCII, with A-Z lower-cased.  Null and empty texts have no words.
    Items without a text or word are never found; repeated items count once by
    id, and words of items without an id are hit though they name no item.  All other columns and all rows stay as they are; a column
    named ``into`` is replaced.

    The benchmark is sent to the executors in blocks of ``block_chars``
    characters, so a benchmark of any size fits; documents are scanned once
    for each block, and a scan's findings are written to the checkpoint
    folder before the next one.
    """
    out = documents
    for block, passages in enumerate(_blocks(benchmark, block_chars)):
        found = _scanner(passages)(F.col(text))
        if block == 0:
            out = out.withColumn(into, found)
            continue
        merged = [
            F.concat(f"{into}.{part}", f"__more.{part}").alias(part) for part in ("spans", "items")
        ]
        out = out.checkpoint().withColumn("__more", found)
        out = out.withColumn(into, F.struct(F.col(f"{into}.n_words").alias("n_words"), *merged)).drop("__more")
    total = F.col("__summed")
    hit = total["n_hit"]
    return (
        out.withColumn("__summed", _summary()(F.col(f"{into}.spans"), F.col(f"{into}.items")))
        .withColumn(
            into,
            F.struct(
                F.col(f"{into}.n_words").alias("n_words"),
                hit.alias("n_hit"),
                total["items"].alias("items"),
                total["digest"].alias("digest"),
                ((hit > 0) & (20 * hit >= F.col(f"{into}.n_words"))).alias("contaminated"),
            ),
        )
        .drop("__summed")
    )

