"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found without comparing all of them.  Each dimension keeps
its entries' coordinates in order, with a bit mask of the entries up to each
place.  The distance to a first guess is a radius around the vector; in every
dimension it selects a range of coordinates, whose entries are the difference
of two masks.  Only the entries in all of these ranges can be nearer, and they
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components become whole numbers of 1/256.
SCALE = 256
#: Larger whole numbers count as this one, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
_ONE = np.uint64(1)


@dataclass
class PartSearch:
    """The entries of one part's codebook, at most 64, ready for exact nearest-entry searches."""

    entries: np.ndarray  # one row for each entry, whole numbers

    def __post_init__(self):
        count, width = self.entries.shape
        self.order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, self.order, axis=0)
        bits = _ONE << self.order.astype(np.uint64)
        self.masks = np.zeros((count + 1, width), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.masks[1:])

    def _distance(self, vectors: np.ndarray, entry: np.ndarray) -> np.ndarray:
        apart = vectors - self.entries[entry]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector its nearest entry, the first of equally near ones, and the squared distance."""
        count, width = self.entries.shape
        # First guess: the entry next to the vector in the dimension where the entries are spread most.
        widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        at = np.minimum(np.searchsorted(self.sorted[:, widest], vectors[:, widest]), count - 1)
        best = self.order[at, widest]
        least = self._distance(vectors, best)
        radius = np.ceil(np.sqrt(least.astype(float))).astype(np.int64) + 1

        inside = np.full(len(vectors), ~np.uint64(0))
        for dim in range(width):
            low = np.searchsorted(self.sorted[:, dim], vectors[:, dim] - radius, side="left")
            high = np.searchsorted(self.sorted[:, dim], vectors[:, dim] + radius, side="right")
            inside &= self.masks[high, dim] ^ self.masks[low, dim]
        rows = np.arange(len(vectors))
        while len(rows):  # the lowest candidate of each vector, then the next
            left = inside[rows]
            lowest = left & (~left + _ONE)
            entry = np.bitwise_count(lowest - _ONE).astype(np.int64)
            distance = self._distance(vectors[rows], entry)
            nearer = (distance < least[rows]) | ((distance == least[rows]) & (entry < best[rows]))
            best[rows[nearer]], least[rows[nearer]] = entry[nearer], distance[nearer]
            inside[rows] = left ^ lowest
            rows = rows[inside[rows] != 0]
        return best, least


def _numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of floating-point numbers as rows of whole numbers."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def usable(vector: Column | str, width: int | None = None) -> Column:
    """Whether a vector is there, with finite numbers only, and of the given width if any."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    right = finite if width is None else finite & (F.size(vector) == width)
    return vector.isNotNull() & F.coalesce(right, F.lit(False))


def fit_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> np.ndarray:
    """Codebooks for ``vectors`` (columns vec_id and embedding), shaped parts, entries, numbers.

    They start as the parts of the vectors with the ``entries`` (at most 64)
    smallest ids.  In each round every part of every vector is assigned to its
    nearest entry, and each entry becomes the mean of what it was assigned,
    rounded down; an entry with nothing stays.  Every task sums up what it
    reads, so only the sums of each entry are shuffled and fetched.
    """
    first = vectors.filter(usable("embedding")).orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    start = [row.embedding for row in first.select("embedding").limit(entries).collect()]
    width = len(start[0]) if start else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = [vector for vector in start if len(vector) == width]
    books = _numbers(pa.array(start, pa.list_(pa.float64())), width) if width else np.zeros((len(start), 0), np.int64)
    books = books.reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    if not books.size:
        return books
    kept = vectors.filter(usable("embedding", width)).select("embedding")

    for _ in range(rounds):
        searches = [PartSearch(book) for book in books]

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                rows = _numbers(batch.column(0), width).reshape(-1, parts, width // parts)
                for part, search in enumerate(searches):
                    entry, _ = search.nearest(rows[:, part])
                    np.add.at(total[part], entry, rows[:, part])
                    np.add.at(count[part], entry, 1)
            part, entry = np.nonzero(count)
            columns = [part, entry, count[part, entry], list(total[part, entry])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, [pa.int64()] * 3 + [pa.list_(pa.int64())])],
                ["part", "entry", "count", "total"],
            )

        each = kept.mapInArrow(sums, "part long, entry long, count long, total array<long>")
        gathered = each.groupBy("part", "entry").agg(
            F.sum("count").alias("count"),
            *(F.sum(F.col("total")[at].cast("decimal(38,0)")).alias(f"total_{at}") for at in range(width // parts)),
        )
        books = books.copy()
        for row in gathered.collect():  # one row for each entry of a codebook at most
            books[row.part, row.entry] = [int(total) // row["count"] for total in row[3:]]
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with columns ``code`` and ``error``, which replace these names.

    ``code`` holds the number of the nearest entry for each part, and ``error``
    sums the squared distances to them, in the codebooks' whole numbers.  Rows
    are dropped whose vector is null, has null or non-finite numbers, or
    another width than the codebooks.
    """
    parts, _, size = codebooks.shape
    searches = [PartSearch(book) for book in codebooks] if codebooks.size else []

    @F.arrow_udf("struct<code:binary,error:long>")
    def encode(held: pa.Array) -> pa.Array:
        rows = _numbers(held, parts * size).reshape(len(held), parts, size)
        codes, error = np.zeros((len(held), parts), np.uint8), np.zeros(len(held), np.int64)
        for part, search in enumerate(searches):
            codes[:, part], distance = search.nearest(rows[:, part])
            error += distance
        return pa.StructArray.from_arrays(
            [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)], ["code", "error"]
        )

    kept = vectors.filter(usable("embedding", parts * size if codebooks.size else -1))
    names = [name for name in vectors.columns if name not in ("code", "error")]
    return kept.withColumn("__coded", encode("embedding")).select(*names, "__coded.code", "__coded.error")
