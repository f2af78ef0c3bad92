"""Removing repeated lines from a corpus, near copies included.

A line is the set of its character shingles.  Their hashes deal all of them into
a few parts, and the signature keeps the smallest and the largest value of each
part in each of two orders.  Two lines agree in an entry with the probability of their
similarity, so groups of entries serve as buckets.
Lines that share a bucket are compared exactly, similar ones are linked, and of
every group of linked lines the corpus keeps one.  All of it runs as Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.llm.links import group_similar, written_once

SHINGLE = 9
#: The shingles of a line are dealt into so many parts, a power of two, by their hash; each part gives ROWS entries.
PARTS = 8
ROWS = 4
#: Characters of fixed width, so that a shingle is found without counting from the start.
WIDE, WIDTH = "utf-32", 4
BLANK = r"\A[\x20\x09-\x0D]*\z"


def _document() -> Column:
    """A number for each document; rows that repeat an id and its text are one document."""
    return F.xxhash64("doc_id", "text")


def _lines(documents: DataFrame) -> DataFrame:
    """Every line with a word: columns document, doc_id, at (its place), line and node (its hash)."""
    lines = documents.select(_document().alias("document"), "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.filter(~F.col("line").rlike(BLANK)).withColumn("node", F.xxhash64("line"))


def _starts(wide: Column) -> Column:
    """The bytes where a line's shingles start; a line that is shorter than one is a shingle itself."""
    return F.sequence(F.lit(1), F.greatest(F.length(wide) - (SHINGLE - 1) * WIDTH, F.lit(1)), F.lit(WIDTH))


def _characters(wide: Column | str, start: Column) -> Column:
    return F.substring(wide, start, F.lit(SHINGLE * WIDTH))


def _shingle(wide: Column | str, start: Column) -> Column:
    """The hash of one shingle.

    32 bits are enough to tell the shingles of two lines apart, and take half
    the room in the checkpoint folder.
    """
    return F.hash(_characters(wide, start))


def _shingles_of(line: Column) -> Column:
    """Hashes of a line's distinct shingles."""
    return F.array_distinct(F.transform(
        F.array(F.encode(line, WIDE)), lambda wide: F.transform(_starts(wide), lambda start: _shingle(wide, start))
    )[0])


def _signatures(lines: DataFrame) -> DataFrame:
    """Per distinct line its first place in the corpus, how often it occurs, and its buckets.

    Each shingle becomes a row, so that generated code computes the minima; the
    rows of a line stay in the partition that holds the line.
    """
    # A null id comes last, so a document with an id keeps the line.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "document", "at")
    distinct = lines.groupBy("node").agg(
        F.min("line").alias("line"), F.min(place).alias("first"), F.count("*").alias("times")
    )
    # Plain columns are cheaper to group by than a struct.
    line = ["node", "times", "last", "doc_id", "document", "at"]
    wide = distinct.select("node", "times", "first.*", F.encode("line", WIDE).alias("wide"))
    shingles = (
        wide.select(*line, "wide", F.explode(_starts(F.col("wide"))).alias("start"))
        .select(*line, F.xxhash64(_characters("wide", F.col("start"))).alias("hash"))
        .withColumn("part", F.col("hash").bitwiseAND(F.lit(PARTS - 1)))
    )
    # The halves of the hash order the shingles in two ways, and each order has two ends.
    low = F.shiftleft("hash", 32)
    ends = (F.min("hash"), F.min(low), F.max("hash"), F.max(low))
    least = shingles.groupBy(*line, "part").agg(*(end.alias(f"end_{number}") for number, end in enumerate(ends)))
    signed = least.groupBy(*line).agg(*(
        F.min(F.when(F.col("part") == part, F.col(f"end_{number}"))).alias(f"entry_{part}_{number}")
        for part in range(PARTS) for number in range(ROWS)
    ))

    def bucket(part: int) -> Column:
        """Half of the entries are the next part's, so that no bucket of a short line hangs on one shingle."""
        entries = [f"entry_{(part + 2 * number // ROWS) % PARTS}_{number}" for number in range(ROWS)]
        return F.when(F.coalesce(*entries).isNotNull(), F.xxhash64(F.lit(part), *entries))

    return signed.select(
        "node", F.struct("last", "doc_id", "document", "at").alias("first"), "times",
        F.array_compact(F.array(*(bucket(part) for part in range(PARTS)))).alias("buckets"),
    )


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and columns lines and removed.

    Lines are linked if they share ``similarity`` of their distinct shingles of
    nine characters.  Of all lines that links connect, the corpus keeps one: the
    first in the document with the smallest id.  ``lines`` counts a document's
    lines with a word and ``removed`` those taken out.  Blank lines stay, all
    other columns stay, and so does every row; a text of which nothing is left
    is empty.  A null text stays null.  Rows that repeat both id and text count
    as one document and keep the same lines.
    """
    lines = _lines(documents)
    signed = _signatures(lines).checkpoint()

    def sets_of(nodes: DataFrame) -> DataFrame:
        return (
            lines.select("node", "line").join(written_once(nodes), "node", "left_semi")
            .groupBy("node").agg(F.min("line").alias("set"))
        )

    # A line takes less room than its shingles, which are made where two lines are compared.
    groups = group_similar(
        signed.select("node", F.explode("buckets").alias("bucket")), sets_of, similarity, _shingles_of
    )
    repeated = (
        signed.join(groups, "node", "left").filter("times > 1 or component is not null")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    keepers = repeated.groupBy("component").agg(F.min("first").alias("keeper"))
    verdicts = written_once(
        repeated.join(keepers, "component")
        .select("node", F.col("keeper.document").alias("keeper"), F.col("keeper.at").alias("kept_at"))
    )
    removed = written_once(
        lines.select("document", "at", "node").join(verdicts, "node")
        .filter("document <> keeper or at <> kept_at")
        .groupBy("document").agg(F.collect_set("at").alias("__out"))
        .withColumnRenamed("document", "__document")
    )

    def without_removed(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__out")
        return F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")

    split = F.split("text", "\n")
    worded = F.size(F.filter(split, lambda line: ~line.rlike(BLANK)))
    return (
        documents.withColumn("__document", _document()).join(removed, "__document", "left")
        .withColumn("lines", F.when(F.col("text").isNull(), 0).otherwise(worded))
        .withColumn("removed", F.when(F.col("__out").isNull(), 0).otherwise(F.size("__out")))
        .withColumn("text", F.when(F.col("__out").isNull(), F.col("text")).otherwise(
            F.transform(F.array(split), without_removed)[0]
        ))
        .drop("__document", "__out")
    )
