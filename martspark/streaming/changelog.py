"""Idempotent sinks for streaming results keyed by a column.

An aggregation in update mode emits, per micro-batch, the keys whose value
changed.  :func:`write_changes` stores those rows under the batch's own
folder, overwriting it, so a batch replayed after a failure replaces its
earlier attempt instead of adding to it.  :func:`latest` reads the current
value of every key: the row of its highest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_changes(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def latest(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in a change log written by :func:`write_changes`."""
    changes = spark.read.parquet(target)
    values = [c for c in changes.columns if c not in (*keys, BATCH_COLUMN)]
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return newest.select(*keys, *(F.col(f"_v.{c}").alias(c) for c in values))
