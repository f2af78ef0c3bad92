"""Near-duplicate documents by ProbMinHash.

A document is the set of its five-word shingles, weighted by how often they
occur.  Each shingle throws points in time onto the registers of a signature,
at a rate equal to its weight, and each register keeps the shingle that came
first; a document stops as soon as no later point can change it.  Two documents
agree in a register with the probability of their weighted similarity, so
groups of registers serve as buckets.  Documents that share a bucket are
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.llm.links import group_similar, written_once
from martspark.llm.tokens import Chunk, chunks, grams, mix

SHINGLE = 5
BANDS = 14
ROWS = 4
REGISTERS = BANDS * ROWS
#: Random numbers drawn at once, at most about this many.
DRAWS = 1 << 17


def shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (text, hash, count), sorted by text and hash.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, counts = chunk.hashes(), np.diff(chunk.first)
    owners = chunk.owners()
    found = mix(grams(words, SHINGLE))
    texts = owners[: len(found)]
    whole = texts == owners[SHINGLE - 1 :]
    texts, found = [texts[whole]], [found[whole]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        value = np.zeros(len(short), np.uint64)
        for at in range(size):
            value = mix(value + words[chunk.first[short] + at])
        texts.append(short)
        found.append(value)
    texts, found = np.concatenate(texts), np.concatenate(found)
    order = np.lexsort((found, texts))
    texts, found = texts[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (found[1:] != found[:-1])
    starts = np.flatnonzero(new)
    return texts[starts], found[starts], np.diff(np.append(starts, len(found)))


def signatures(texts: np.ndarray, found: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """One row of registers for each of ``count`` texts, from weighted elements."""
    first = np.full(count * REGISTERS, np.inf)
    kept = np.zeros(count * REGISTERS, np.uint64)
    time, draw = np.zeros(len(texts)), 0
    while len(texts):
        many = int(np.clip(DRAWS // len(texts), 1, 64))
        seeds = (np.arange(draw + 1, draw + many + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        bits = mix(found[:, None] ^ seeds)
        chance = (bits >> np.uint64(11)).astype(float) / (1 << 53)
        times = time[:, None] + np.cumsum(-np.log1p(-chance) / weights[:, None], axis=1)
        at = texts[:, None] * REGISTERS + (mix(bits) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, at, times)
        won = times == first[at]
        kept[at[won]] = np.broadcast_to(found[:, None], at.shape)[won]
        time, draw = times[:, -1], draw + many
        going = time < first.reshape(count, REGISTERS).max(axis=1)[texts]
        texts, found, weights, time = texts[going], found[going], weights[going], time[going]
    return kept.reshape(count, REGISTERS)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _bucket_function():
    """From a text to the buckets of its signature; none for a text without words."""

    @F.arrow_udf("array<long>")
    def buckets(texts: pa.Array) -> pa.Array:
        parts, sizes = [np.zeros(0, np.uint64)], []
        for chunk in chunks(texts):
            of, found, counts = shingles(chunk)
            has = np.diff(chunk.first) > 0
            rows = signatures(of, found, 1 + np.log(counts), len(chunk))[has].reshape(-1, BANDS, ROWS)
            bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
            for at in range(ROWS):
                bucket = mix(bucket + rows[:, :, at])
            parts.append(bucket.ravel())
            sizes.append(has * BANDS)
        return _lists(np.concatenate(parts), np.concatenate(sizes or [np.zeros(0, int)]))

    return buckets


def _shingle_function():
    """From a text to the hashes of its distinct shingles."""

    @F.arrow_udf("array<long>")
    def distinct(texts: pa.Array) -> pa.Array:
        parts, sizes = [np.zeros(0, np.uint64)], []
        for chunk in chunks(texts):
            of, found, _ = shingles(chunk)
            parts.append(found)
            sizes.append(np.bincount(of, minlength=len(chunk)))
        return _lists(np.concatenate(parts), np.concatenate(sizes or [np.zeros(0, int)]))

    return distinct


def _signed(documents: DataFrame) -> DataFrame:
    """Every row's doc_id, ``key`` (its id and text), ``node`` (its text) and buckets."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", _key().alias("key"), F.xxhash64(text).alias("node"), _bucket_function()(text).alias("buckets")
    ).checkpoint()


def _key() -> Column:
    """A number for each document; rows that repeat an id and its text are one document."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _classes(documents: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The class of every text that several documents share, or that has a similar one.

    Columns node, ``component``, and ``first``: the doc_id and key of the class's
    document with the smallest id.
    """
    # A null id comes last.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    # Equal texts have equal buckets.
    nodes = (
        signed.filter(F.size("buckets") > 0).groupBy("node", "buckets")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies")).checkpoint()
    )

    def sets_of(wanted: DataFrame) -> DataFrame:
        """The shingles of each text, made from one of its documents."""
        keys = nodes.join(wanted, "node", "left_semi").select("first.key")
        texts = documents.select(_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
        found = texts.join(keys, "key", "left_semi")
        return found.select(F.xxhash64("text").alias("node"), _shingle_function()("text").alias("set")).dropDuplicates(["node"])

    groups = group_similar(nodes.select("node", F.explode("buckets").alias("bucket")), sets_of, similarity)
    classes = (
        nodes.join(groups, "node", "left").filter("copies > 1 or component is not null")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    ).checkpoint()
    firsts = classes.groupBy("component").agg(F.min("first").alias("first"))
    return classes.drop("first").join(firsts, "component")


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of every document: columns doc_id and class_id, the smallest id in the class.

    Documents are linked if they share ``similarity`` of their distinct
    five-word shingles, and a class is everything that links connect.  Equal
    texts are one node, so copies are never compared.  Null, empty and
    wordless texts are each a class of their own.  Every row gets its class, so
    an id whose rows have different texts can be in several.  Documents without
    an id are compared like others; the class of such documents alone is null.
    """
    signed = _signed(documents)
    classes = _classes(documents, signed, similarity).select("node", F.struct("first.doc_id").alias("class"))
    return signed.join(classes, "node", "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class.doc_id")).alias("class_id")
    )


def without_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with one row of each class of :func:`near_duplicates`, the one with the smallest id.

    Of rows that repeat both id and text one stays, also where the text has no
    words or the id is null.  Among different texts under one id, each class
    still keeps one.
    """
    signed = _signed(documents)
    classes = _classes(documents, signed, similarity).select("node", F.col("first.key").alias("stays"))
    copies = written_once(
        signed.join(classes, "node").filter("key <> stays").select(F.col("key").alias("__key")).distinct()
    )
    repeated = written_once(
        signed.groupBy(F.col("key").alias("__key")).agg(F.count("*").alias("rows")).filter("rows > 1").select("__key")
    )
    kept = documents.withColumn("__key", _key()).join(copies, "__key", "left_anti")
    once = kept.join(repeated, "__key", "left_anti")
    return once.unionByName(kept.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])).select(*documents.columns)
