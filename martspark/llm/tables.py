"""Reading the corpus tables, and choosing the labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from a checksum of its id written as text; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    folds: int,
    held_out: int,
    rows: int,
) -> DataFrame:
    """Columns text and label of at most ``rows`` labelled documents outside the held-out fold.

    The sample takes the smallest hashes of the ids, so it is spread evenly
    and is the same on every run.  Only ids are ranked; the texts of the
    chosen documents alone are then fetched.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .filter(fold(F.col("doc_id"), folds) != held_out)
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # At most `rows` small rows, so this side fits on every executor.
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id"
    )
