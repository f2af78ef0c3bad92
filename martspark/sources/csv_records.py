"""Records of a CSV file whose quoted fields hold line breaks, found by many tasks.

Spark reads such a file with one task, since a split may start inside a field.
Quotes come in pairs, so their number before a line tells whether the line
starts a record.  The lines of each split are counted first; then they are dealt
into chunks that start and end with whole records, and put together there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_QUOTED = r'[ \t]*+(?:"[^"]*+")++[ \t]*+'
_FIELD = rf'(?:{_QUOTED}|[^",\r\n]*+)'
#: A record whose quotes all enclose a field or are doubled inside one.
REGULAR = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines (columns id, in the file's order, split, value and odd: whether its quotes are), kept on disk.

    They are kept because another scan might split the file elsewhere.
    """
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return (
        spark.read.option("lineSep", "\n").text(path)
        .select(F.monotonically_increasing_id().alias("id"), "value", (quotes % 2).alias("odd"))
        .withColumn("split", F.shiftright("id", 33))
        .persist(StorageLevel.DISK_ONLY)
    )


def records(lines: DataFrame) -> DataFrame:
    """The records after the header (column record), from :func:`numbered_lines`; blank ones are left out.

    Only a few numbers for each split reach the driver.
    """
    splits = lines.groupBy("split").agg(
        F.min("id").alias("first"),
        F.min(F.when(F.col("odd") == 1, F.col("id"))).alias("first_odd"),
        (F.sum("odd") % 2).alias("odd"),
        F.min(F.when(F.col("value").rlike(r"\S"), F.col("id"))).alias("worded"),
    ).orderBy("split").collect()
    header = min(s.worded for s in splits if s.worded is not None)
    bounds, inside, before = [], False, 0
    for s in splits:
        # Where a split starts inside a field, the next line with an odd number of quotes ends the record.
        start = s.first if not inside else None if s.first_odd is None else s.first_odd + 1
        bounds.append((s.split, start, before))
        before = before if start is None else s.split
        inside ^= s.odd == 1
    chunks = lines.sparkSession.createDataFrame(bounds, "split long, start long, before long")
    so_far = Window.partitionBy("chunk").orderBy("id")
    closed = F.coalesce(F.sum("odd").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 0
    parts = F.array_sort(F.collect_list(F.struct("id", "value")))
    return (
        lines.join(F.broadcast(chunks), "split")
        .withColumn("chunk", F.when(F.col("id") >= F.col("start"), F.col("split")).otherwise(F.col("before")))
        .select("chunk", "id", "value", F.when(closed, F.col("id")).alias("begins"))
        .withColumn("record_id", F.max("begins").over(so_far))
        .groupBy("chunk", "record_id").agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"))
        .filter(F.col("record_id") > header)
        .select(F.regexp_replace("record", r"\r\z", "").alias("record"))
        .filter(F.col("record").rlike(r"\S"))
    )
