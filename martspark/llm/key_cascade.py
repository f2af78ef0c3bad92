"""Exact membership in a list of keys, held as a cascade of Bloom filters.

The first filter encodes the listed keys.  Some of the corpus's other keys pass
it by chance; the second filter encodes those, the third encodes the listed
keys that pass the second by chance, and so on until none is left.  Because
the cascade is built over every key that the corpus holds, its answer for any
of these keys is exact, at about ten bits for each listed key, and looking a
key up needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.llm.tokens import mix

BITS_PER_KEY = 10
PLACES = 7
#: Bits in one bitmap of Spark's bitmap functions.
BITMAP = 1 << 15


def _places(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    """The bits of level ``level`` that belong to each key, given two hashes of it."""
    start = mix(first + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = mix(second ^ start) | np.uint64(1)
    return [((start + np.uint64(i) * step) % np.uint64(bits)).astype(np.int64) for i in range(PLACES)]


def _hashes(key: Column) -> tuple[Column, Column]:
    """128 bits of hash, so that two keys of a corpus practically never share them."""
    return F.xxhash64(key), F.xxhash64(F.lit("second"), key)


def _words(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


@dataclass(frozen=True)
class KeyCascade:
    """Filters by level; even levels hold listed keys, odd ones keys that are not listed."""

    levels: tuple[np.ndarray, ...]

    def contains(self, key: Column) -> Column:
        """Whether each key is listed; exact for every key of the universe.  A null key is not."""
        levels = self.levels

        @F.arrow_udf("boolean")
        def look_up(first: pa.Array, second: pa.Array) -> pa.Array:
            first, second = _words(first), _words(second)
            listed = np.zeros(len(first), bool)
            going = np.arange(len(first))
            for level, held in enumerate(levels):
                passed = np.ones(len(going), bool)
                for place in _places(first[going], second[going], level, len(held) * 8):
                    passed &= (held[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                listed[going[~passed]] = level % 2 == 1
                going = going[passed]
            listed[going] = len(levels) % 2 == 1
            return pa.array(listed)

        return key.isNotNull() & look_up(*_hashes(F.coalesce(key, F.lit(""))))


def _filter_of(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """A Bloom filter of ``keys``, put together by Spark in pieces of 4 KB."""
    pieces = -(-count * BITS_PER_KEY // BITMAP)

    @F.arrow_udf("array<long>")
    def places(first: pa.Array, second: pa.Array) -> pa.Array:
        found = np.stack(_places(_words(first), _words(second), level, pieces * BITMAP), axis=1)
        ends = np.arange(0, found.size + 1, PLACES, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    bit = F.explode(places("first", "second")).alias("bit")
    held = np.zeros(pieces * BITMAP // 8, np.uint8)
    parts = (
        keys.select(bit).distinct()
        .groupBy((F.col("bit") / BITMAP).cast("long").alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP).alias("bitmap"))
    )
    for row in parts.toLocalIterator():
        held[row.piece * BITMAP // 8 :][: BITMAP // 8] = np.frombuffer(row.bitmap, np.uint8)
    return held


def build_cascade(universe: DataFrame, most_bytes: int = 256 << 20) -> KeyCascade:
    """The cascade for ``universe``: column key with every key that will be looked up, and listed.

    Repeated keys count once, and are listed if any of their rows says so;
    null keys are left out.  The filters travel to every executor, so a list
    whose first filter would pass ``most_bytes`` is refused; split such a list
    by a hash of the key and build a cascade for each part.
    """
    keys = (
        universe.filter("key is not null").groupBy("key").agg(F.max("listed").alias("listed"))
        .select(*(h.alias(n) for h, n in zip(_hashes(F.col("key")), ("first", "second"), strict=True)), "listed")
        .checkpoint()
    )
    encoded, others = keys.filter("listed"), keys.filter("not coalesce(listed, false)")
    levels: list[np.ndarray] = []
    while count := encoded.count():
        if count * BITS_PER_KEY > most_bytes * 8:
            raise ValueError(f"{count} listed keys need a filter of more than {most_bytes} bytes")
        held = _filter_of(encoded, len(levels), count)
        levels.append(held)
        encoded, others = others.filter(_passes(held, len(levels) - 1)).checkpoint(), encoded
    return KeyCascade(tuple(levels))


def _passes(held: np.ndarray, level: int) -> Column:
    """Whether the keys of a row pass one filter."""

    @F.arrow_udf("boolean")
    def test(first: pa.Array, second: pa.Array) -> pa.Array:
        passed = np.ones(len(first), bool)
        for place in _places(_words(first), _words(second), level, len(held) * 8):
            passed &= (held[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return pa.array(passed)

    return test("first", "second")
