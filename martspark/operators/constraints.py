"""Data tests as violation queries: a test passes when its result is empty.

Each builder returns the offending keys with their row counts rather than
the offending rows, so the output stays proportional to the number of bad
keys, and every key is counted with a map-side partial aggregation first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, column: str, count_col: str = "occurrences") -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column, from a single pass over ``df``."""
    counted = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
    return counted.unpivot([], list(columns), "column_name", "null_rows")


def orphan_keys(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    count_col: str = "child_rows",
) -> DataFrame:
    """Non-null child keys equal to no parent key, with the child rows holding each.

    The child is reduced to one row per key before the anti join, so a hot
    key costs one row in the exchange; NULL keys are left to a not-null test.
    """
    per_key = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    parents = parent.select(F.col(parent_column).alias("value")).distinct()
    return per_key.join(parents, "value", "left_anti").select(
        F.col("value").cast("string").alias("value"), count_col
    )


def grain_violations(
    df: DataFrame, columns: Sequence[str], count_col: str = "duplicate_count"
) -> DataFrame:
    """Key combinations held by more than one row (NULLs group together)."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )
