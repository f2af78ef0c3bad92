"""Ranked full-text search for many items at once.

The documents that a task reads form a grid of terms and documents, in which
each occurrence has an impact.  The grid is kept as a compressed quadtree: bits
say which quarters of a cell hold anything, and every cell stores the largest
impact inside it.  To rank documents for an item, the paths of its terms'
rows go down the tree together, half of a document range at a time.  The sum
of the largest impacts bounds the score of every document of a range, so the
most promising ranges come first, and the search ends when no range can hold a
better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martspark.llm.tokens import ALPHANUMERIC, Chunk, chunks

#: Documents and occurrences of a grid, about; a task that reads more makes several grids.
GRID_DOCUMENTS = 1 << 14
GRID_OCCURRENCES = 1 << 22
#: Document ranges that are halved at once.
AT_ONCE = 256
#: Stands for a null id, which ranks behind all others.
NO_ID = np.iinfo(np.int64).max
_ONE = np.uint64(1)


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of 31-bit numbers moved apart, with a free bit in front of each."""
    values = values.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


class ImpactTree:
    """A sparse grid of positive impacts with the largest one of every quarter, level by level.

    Cells are numbered level by level from the root, which is 0.  Bit
    ``4 * cell + quarter`` says whether the quarter holds anything, and the set
    bits up to it are the quarter's own number.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        largest = max(int(terms.max(initial=0)), int(documents.max(initial=0)), 1)
        self.levels = largest.bit_length()
        codes = (_spread(terms) << _ONE) | _spread(documents)
        order = np.argsort(codes)
        codes, impacts = codes[order], impacts[order]
        cells, held = [codes], [impacts]
        for _ in range(self.levels):
            above = codes >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            codes, impacts = above[starts], np.maximum.reduceat(impacts, starts)
            cells.append(codes)
            held.append(impacts)
        cells, held = cells[::-1], held[::-1]
        bits, first = [], 0
        for above, below in zip(cells, cells[1:]):
            parent = first + np.searchsorted(above, below >> np.uint64(2))
            bits.append(4 * parent + (below & np.uint64(3)).astype(np.int64))
            first += len(above)
        places = np.concatenate(bits)
        self.words = np.zeros(first // 16 + 1, np.uint64)
        np.bitwise_or.at(self.words, places >> 6, _ONE << (places & 63).astype(np.uint64))
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        # The last entry belongs to cells that do not exist, which have the number -1.
        self.largest = np.concatenate([*held, [0]])

    def quarter(self, cells: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The numbers of quarters (0 to 3) of cells; -1 where there is nothing."""
        places = 4 * np.maximum(cells, 0) + which
        word, bit = self.words[places >> 6], _ONE << (places & 63).astype(np.uint64)
        number = self.before[places >> 6] + np.bitwise_count(word & (bit - _ONE)) + 1
        return np.where((cells >= 0) & ((word & bit) != 0), number, -1)

    def best(
        self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: int, scores: np.ndarray, found: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of the documents ``found`` so far with ``scores`` and those of the grid.

        ``ids`` has the documents' ids in ascending order, which decide between
        equal scores.
        """
        held = terms >> self.levels == 0  # the others occur in none of the documents
        terms, weights = terms[held], weights[held]
        level = np.zeros(1, np.int64)
        begin = np.zeros(1, np.int64)
        cells = np.zeros((1, len(terms)), np.int64)
        bound = (self.largest[cells] * weights).sum(axis=1)
        while len(level):
            if len(scores) == top:
                hopeful = (bound > scores[-1]) | ((bound == scores[-1]) & (ids[begin] < found[-1]))
                level, begin, cells, bound = level[hopeful], begin[hopeful], cells[hopeful], bound[hopeful]
            if len(bound) > AT_ONCE:
                order = np.argpartition(-bound, AT_ONCE)
                now, later = order[:AT_ONCE], order[AT_ONCE:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            down = level[now] + 1
            shift = self.levels - down
            row = 2 * ((terms >> shift[:, None]) & 1)
            halves = [self.quarter(cells[now], row + half) for half in (0, 1)]
            down, cell = np.tile(down, 2), np.concatenate(halves)
            start = np.concatenate([begin[now], begin[now] + (1 << shift)])
            most = (self.largest[cell] * weights).sum(axis=1)
            single = down == self.levels
            ends, goes = single & (most > 0), ~single & (most > 0)
            if ends.any():
                scores = np.concatenate([scores, most[ends]])
                found = np.concatenate([found, ids[start[ends]]])
                order = np.lexsort((found, -scores))[:top]
                scores, found = scores[order], found[order]
            level = np.concatenate([level[later], down[goes]])
            begin = np.concatenate([begin[later], start[goes]])
            cells = np.concatenate([cells[later], cell[goes]])
            bound = np.concatenate([bound[later], most[goes]])
        return scores, found


def _occurrences(chunk: Chunk, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the sorted ``terms`` occur in a chunk: text, place of the term, and how often."""
    if not len(terms):
        return (np.zeros(0, np.int64),) * 3
    hashes = chunk.hashes()
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[place] == hashes
    pairs, times = np.unique(chunk.owners()[known] * len(terms) + place[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), times


class _Items:
    """Items to search for: their ids, and the distinct terms of each."""

    def __init__(self, ids: pa.Array, texts: list[str | None]):
        self.ids, self.texts = ids, []
        hashes = []
        for chunk in chunks(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True):
            words = chunk.hashes()
            hashes += [np.unique(words[begin:end]) for begin, end in zip(chunk.first, chunk.first[1:])]
        self.terms = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        self.texts = [np.searchsorted(self.terms, words) for words in hashes]


def _statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and the number of documents with each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worded = words = 0
        held = np.zeros(len(terms), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), ALPHANUMERIC, lower=True):
                worded += int((np.diff(chunk.first) > 0).sum())
                words += len(chunk.starts)
                held += np.bincount(_occurrences(chunk, terms)[1], minlength=len(terms))
        some = np.flatnonzero(held)
        # Two more rows, behind those of the terms, have the totals.
        what = np.concatenate([some, [len(terms), len(terms) + 1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(what), pa.array(np.concatenate([held[some], [worded, words]]))], ["what", "count"]
        )

    counts = np.zeros(len(terms) + 2, np.int64)
    summed = documents.select("text").mapInArrow(count, "what long, count long").groupBy("what").agg(F.sum("count"))
    for what, number in summed.collect():  # one row for each of the items' terms at most
        counts[what] = number
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _search(documents: DataFrame, items: _Items, top: int) -> DataFrame:
    """The ``top`` best documents of each item in each task's share (columns item, item_id, doc_id, score)."""
    worded, words, held = _statistics(documents, items.terms)
    weights = np.array([math.floor(1000 * math.log((2 * worded + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    # Frequent terms come first, so the rare ones, which weigh most, share cells that are nearly empty.
    rows = np.empty(len(held), np.int64)
    rows[np.argsort(-held, kind="stable")] = np.arange(len(held))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items.texts)
        waiting: list[tuple] = []

        def search_grid() -> None:
            ids = np.concatenate([part[0] for part in waiting])
            sizes = np.concatenate([part[1] for part in waiting])
            first = np.cumsum([0] + [len(part[0]) for part in waiting])
            document = np.concatenate([part[2] + start for part, start in zip(waiting, first)])
            term = np.concatenate([part[3] for part in waiting])
            times = np.concatenate([part[4] for part in waiting])
            waiting.clear()
            if not len(term):
                return
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            length = 10 + (90 * sizes * worded) // max(words, 1)
            impact = (1_000_000_000 * times) // (1000 * times + 8 * length[document])
            tree = ImpactTree(rows[term], place[document], impact)
            for number, own in enumerate(items.texts):
                own = own[weights[own] > 0]
                if len(own):
                    best[number] = tree.best(rows[own], weights[own], ids[order], top, *best[number])

        for batch in batches:
            ids, row = batch.column(0).fill_null(NO_ID).to_numpy(), 0
            for chunk in chunks(batch.column(1), ALPHANUMERIC, lower=True):
                waiting.append((ids[row : row + len(chunk)], np.diff(chunk.first), *_occurrences(chunk, items.terms)))
                row += len(chunk)
                if (
                    sum(len(part[0]) for part in waiting) >= GRID_DOCUMENTS
                    or sum(len(part[2]) for part in waiting) >= GRID_OCCURRENCES
                ):
                    search_grid()
        if waiting:
            search_grid()
        item = np.repeat(np.arange(len(best)), np.array([len(scores) for scores, _ in best], np.int64))
        scores, found = (np.concatenate([none, *part]) for part in zip(*best, strict=True)) if best else (none, none)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(item), items.ids.take(pa.array(item)),
                pa.array(found, pa.int64(), mask=found == NO_ID), pa.array(scores),
            ],
            ["item", "item_id", "doc_id", "score"],
        )

    kind = "long" if pa.types.is_integer(items.ids.type) else "string"
    return documents.mapInArrow(search, f"item long, item_id {kind}, doc_id long, score long")


def rank_documents(
    documents: DataFrame, items: DataFrame, top: int = 10, block_chars: int = 32_000_000
) -> DataFrame:
    """The best ``top`` documents for the text of each item: columns item_id, rank, doc_id and score.

    ``documents`` has the columns doc_id (whole numbers) and text, ``items``
    has item_id and text; other columns are left out.  Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z lower-cased.  A
    document's score sums, over the item's distinct terms, the weight of the
    term, which falls with the share of documents that have it, times an impact
    that grows with its occurrences and falls with the document's length.
    Documents without any of the terms have no score.  Equal scores rank by
    ascending id, documents without an id last.  Repeated documents are ranked
    one by one.  So are repeated items, whose rows are then repeated.  Null and
    empty texts have no terms.

    Items are sent to the executors in blocks of ``block_chars`` characters,
    and the documents are read twice for each block.  Each task returns its
    ``top`` best documents of each item, and only these are shuffled.
    """
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    whole = items.schema["item_id"].dataType.typeName() in ("byte", "short", "integer", "long")
    asked = items.select(F.col("item_id").cast("long" if whole else "string").alias("item_id"), "text")
    chars = asked.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    count = max(1, -(-chars // block_chars))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = None
    for block in range(count):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        kind = pa.int64() if whole else pa.string()
        held = _Items(pa.array([row.item_id for row in rows], kind), [row.text for row in rows])
        best = (
            _search(slim, held, top).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
        )
        ranked = best if ranked is None else ranked.union(best)
    return ranked
