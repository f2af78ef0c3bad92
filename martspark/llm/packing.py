"""Packing documents into token sequences for training.

The tokens of all documents, each followed by an end token, form a stream in
the order of the rows.  Dynamic programming cuts it into sequences: a cut costs
nothing at the end of a document, little at the end of a sentence, and the
padding that the sequence then needs is added.  The cheapest way to reach a
place comes from one of the places up to one full sequence before it, and a
monotone queue holds the best of these as the window moves on.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from martspark.llm.tokens import Chunk, chunks

SEQUENCE_TOKENS = 4096
#: A sentence ends behind a token that is one of these.
SENTENCE_ENDS = (".", "!", "?", "...", "?!", "!!", "!?", '."', '!"', '?"', ".)", "。", "！", "？")
#: Costs in tokens of padding: a cut inside a document, and every sequence.
SENTENCE_CUT = 8
SEQUENCE_COST = 64
#: Tokens that are cut together; the last sequence stays open for those that follow.
BLOCK_TOKENS = 1 << 20
#: A worker forgets the words it has encoded when they are more than this.
KNOWN_WORDS = 2_000_000
#: Stands between words that are encoded together.
BETWEEN = "|"

_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_LETTERS = np.isin(np.arange(256) | 32, np.arange(ord("a"), ord("z") + 1)) & (np.arange(256) < 128)


class WordEncoder:
    """Token ids of whole texts, where every distinct word is encoded once.

    Suits tokenizers that drop white space, never join characters across it,
    and never join a letter with a punctuation mark behind it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        """A hash table of known words, with the place of their ids, and how many there are."""
        self.words = np.zeros(2 * KNOWN_WORDS, np.uint64)
        self.begins, self.sizes = np.zeros(len(self.words), np.uint32), np.zeros(len(self.words), np.uint32)
        self.known, self.used, self.ids = 0, 0, np.zeros(1 << 20, np.uint32)

    def _encode(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """The ids of all words in one list, and how many each word has."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [word.ids for word in found]
        return list(chain.from_iterable(ids)), np.array([len(own) for own in ids])

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same, faster: the words are encoded as one text, with a sign between them."""
        sign, _ = self._encode([BETWEEN])
        text = f" {BETWEEN} ".join(words)
        ids = np.array(self._encode([text])[0], np.uint32)
        between = np.flatnonzero(ids == sign[0])
        if len(sign) > 1 or len(between) != len(words) - 1:  # a word has the sign itself
            ids, sizes = self._encode(words)
            return np.array(ids, np.uint32), sizes
        return np.delete(ids, between), np.diff(np.concatenate([[-1], between, [len(ids)]])) - 1

    def sentence_ends(self) -> np.ndarray:
        """For every id whether a sentence ends behind it."""
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for mark in SENTENCE_ENDS:
            ids, _ = self._encode([mark])
            if len(ids) == 1:
                ends[ids[0]] = True
        return ends

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word is in the table; an empty slot if it is not known."""
        slots = (hashes % np.uint64(len(self.words))).astype(np.int64)
        going = np.arange(len(slots))
        while len(going):
            held = self.words[slots[going]]
            going = going[(held != hashes[going]) & (held != 0)]
            slots[going] = (slots[going] + 1) % len(self.words)
        return slots

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode distinct words that are not known yet."""
        parts = [self._encode_joined(words[at : at + 1000]) for at in range(0, len(words), 1000)]
        ids, sizes = (np.concatenate(part) for part in zip(*parts))
        begins = self.used + np.cumsum(sizes) - sizes
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used, self.known = self.used + len(ids), self.known + len(words)
        while len(hashes):
            slots, placed = np.unique(self._slots(hashes), return_index=True)
            self.words[slots], self.begins[slots], self.sizes[slots] = hashes[placed], begins[placed], sizes[placed]
            hashes, begins, sizes = (np.delete(values, placed) for values in (hashes, begins, sizes))

    def encode(self, chunk: Chunk, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chunk's texts, each with ``end_id`` behind it, and where each text begins."""
        chunk = _without_marks(chunk)
        hashes = np.maximum(chunk.hashes(), 1)
        if self.known + len(hashes) > KNOWN_WORDS:
            self._forget()
        slots = self._slots(hashes)
        unknown = np.flatnonzero(self.words[slots] == 0)
        if len(unknown):
            new, first = np.unique(hashes[unknown], return_index=True)
            data, first = chunk.data.tobytes(), unknown[first]
            spans = zip(chunk.starts[first].tolist(), chunk.ends[first].tolist(), strict=True)
            self._learn(new, [data[start:end].decode() for start, end in spans])
            slots[unknown] = self._slots(hashes[unknown])
        lengths = self.sizes[slots].astype(np.int64)
        ends = np.cumsum(lengths)
        out = self.ids[np.arange(lengths.sum()) + np.repeat(self.begins[slots] - (ends - lengths), lengths)]
        texts = np.concatenate([[0], ends])[chunk.first]
        return np.insert(out, texts[1:], end_id), texts + np.arange(len(texts))


def _without_marks(chunk: Chunk) -> Chunk:
    """The chunk with the punctuation behind a word as a word of its own, so there are fewer distinct ones."""
    mark = _MARKS[chunk.data]
    mark[1:] &= _LETTERS[chunk.data[:-1]]
    mark[chunk.bounds[:-1][chunk.bounds[:-1] < len(mark)]] = False
    places = np.flatnonzero(mark)
    starts, ends = (np.sort(np.concatenate([old, places])) for old in (chunk.starts, chunk.ends))
    return Chunk(chunk.data, chunk.bounds, starts, ends, np.searchsorted(starts, chunk.bounds))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def cheapest_cuts(places: np.ndarray, costs: np.ndarray, capacity: int, closed: bool) -> list[int]:
    """Where to cut, as indexes into ``places``, which rise from 0 by at most ``capacity``.

    ``costs`` is the price of a cut at each place.  A sequence is padded to
    ``capacity`` tokens unless its length is a power of two.  If not ``closed``,
    the tokens behind the last cut stay open and cost nothing yet.
    """
    unpadded = [1 << bit for bit in range(capacity.bit_length()) if 1 << bit <= capacity]
    before = [np.searchsorted(places, places - length) for length in unpadded]
    exact = [np.flatnonzero(places[start] == places - length) for start, length in zip(before, unpadded)]
    to = np.concatenate(exact)
    order = np.argsort(to, kind="stable")
    to = to[order].tolist() + [len(places)]
    origin = np.concatenate([start[found] for start, found in zip(before, exact)])[order].tolist()

    at, price = places.tolist(), costs.tolist()
    best, came = [0.0] * len(at), [0] * len(at)
    queue = deque([0])  # their best cost and place, added, rise from left to right
    next_exact = 0
    for now in range(1, len(at)):
        here = at[now]
        while at[queue[0]] < here - capacity:
            queue.popleft()
        source = queue[0]
        cost = best[source] + at[source] + capacity - here
        while to[next_exact] == now:
            if best[origin[next_exact]] <= cost:
                source = origin[next_exact]
                cost = best[source]
            next_exact += 1
        cost += price[now]
        best[now], came[now] = cost, source
        cost += here
        while queue and best[queue[-1]] + at[queue[-1]] >= cost:
            queue.pop()
        queue.append(now)

    last = len(at) - 1
    if not closed:
        reach = int(np.searchsorted(places, at[-1] - capacity))
        last = reach + int(np.argmin(best[reach:]))
    cuts = [last]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


class _Stream:
    """Documents, or parts of them, whose tokens are not in a finished sequence yet."""

    def __init__(self, sentence_ends: np.ndarray, capacity: int):
        self.sentence_ends, self.capacity = sentence_ends, capacity
        self.parts: list[tuple] = []  # document, first token, tokens of the document, ids
        self.tokens = 0

    def add(self, document, ids: np.ndarray) -> None:
        self.parts.append((document, 0, len(ids), ids))
        self.tokens += len(ids)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the stream may be cut, and what each cut costs."""
        ids = np.concatenate([part[3] for part in self.parts])
        documents = np.cumsum([len(part[3]) for part in self.parts])
        places = np.union1d(np.flatnonzero(self.sentence_ends[ids]) + 1, np.concatenate([[0], documents]))
        gaps = np.diff(places)
        for long in np.flatnonzero(gaps > self.capacity):  # a sentence longer than a sequence
            places = np.append(places, np.arange(places[long], places[long + 1], self.capacity)[1:])
        places = np.unique(places)
        costs = np.where(np.isin(places, documents), 0, SENTENCE_CUT) + SEQUENCE_COST
        return places, costs

    def cut(self, closed: bool) -> Iterator[list[tuple]]:
        """The pieces of each finished sequence: document, first token, document's tokens, ids."""
        if not self.parts:
            return
        places, costs = self._places()
        cuts = places[cheapest_cuts(places, costs, self.capacity, closed)].tolist()
        parts, self.parts = deque(self.parts), []
        for begin, end in zip(cuts, cuts[1:]):
            pieces, missing = [], end - begin
            while missing:
                document, first, total, ids = parts.popleft()
                if len(ids) > missing:
                    parts.appendleft((document, first + missing, total, ids[missing:]))
                    ids = ids[:missing]
                pieces.append((document, first, total, ids))
                missing -= len(ids)
            yield pieces
        self.parts = list(parts)
        self.tokens = sum(len(part[3]) for part in self.parts)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    sequence_tokens: int = SEQUENCE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The documents (columns doc_id and text) as pieces of token sequences.

    Returns one row for each piece: doc_id, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (unsigned little-endian 32-bit numbers),
    ``doc_tokens`` (with the end token), ``sequence_id`` and ``offset`` in the
    sequence.  Every token is in exactly one piece.  A sequence has at most
    ``sequence_tokens`` tokens.  Null and empty texts have the end token alone;
    repeated rows and rows without an id are packed like any others, and other
    columns are left out.

    Every task packs the rows it reads, in their order and without a shuffle,
    so only a task's last sequence can be short.  The tokenizer's file is read
    once, by the driver, and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        stream = _Stream(encoder.sentence_ends(), sequence_tokens)
        sequence = TaskContext.get().partitionId() << 32
        empty = None

        def rows(closed: bool) -> pa.RecordBatch:
            nonlocal sequence
            found = []
            for pieces in stream.cut(closed):
                offset = 0
                for document, first, total, ids in pieces:
                    found.append((document, first, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            columns = list(zip(*found)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, empty)], schema=empty
            )

        for batch in batches:
            if empty is None:
                kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary()] + [pa.int64()] * 3
                empty = pa.schema(list(zip(schema.names, kinds)))
            names, row = batch.column("doc_id").to_pylist(), 0
            for chunk in chunks(batch.column("text")):
                ids, bounds = encoder.encode(chunk, end_id)
                for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
                    stream.add(names[row], ids[begin:end])
                    row += 1
                if stream.tokens >= block_tokens:
                    yield rows(closed=False)
        if empty is not None:
            yield rows(closed=True)

    kind = documents.schema["doc_id"].dataType
    longs = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType(
        [StructField("doc_id", kind)]
        + [StructField(name, BinaryType() if name == "ids" else LongType()) for name in longs]
    )
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pack, schema)
