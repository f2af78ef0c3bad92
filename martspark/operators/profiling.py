"""Profiling operators over raw text: counts, missing values, key frequencies.

All are single aggregations with a map-side partial step, so a key holding a
large share of the rows never lands whole in one task, and only the small
results (one row, or one row per distinct key) cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, label_col: str, label: str, count_col: str) -> DataFrame:
    """One row: ``label`` and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(label).alias(label_col), count_col
    )


def missing_counts(df: DataFrame, total_col: str, columns: Mapping[str, str]) -> DataFrame:
    """One row: all rows, and per output name the rows where its column is NULL."""
    return df.agg(
        F.count(F.lit(1)).alias(total_col),
        *(F.count_if(F.col(src).isNull()).alias(out) for out, src in columns.items()),
    )


def value_counts(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Rows per distinct value of ``key`` (NULL is one value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def by_count_then_key(count_col: str, key: str) -> list[Column]:
    """Largest count first; equal counts by key in code-point order, NULL last."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_keys(
    df: DataFrame, key: str, count_col: str, n: int = 10, min_count: int = 1
) -> DataFrame:
    """The ``n`` most frequent values of ``key`` counted at least ``min_count`` times.

    Planned as a partial aggregation followed by a bounded top-k
    (``TakeOrderedAndProject``): each task keeps at most ``n`` rows.
    """
    counts = value_counts(df, key, count_col)
    if min_count > 1:
        counts = counts.where(F.col(count_col) >= min_count)
    return counts.orderBy(*by_count_then_key(count_col, key)).limit(n)


def to_long(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """A result reshaped to ``(profile, key, metric, value)`` rows for one report.

    ``key`` names the grouping column, if any; every other column becomes a
    metric with its value as a double.
    """
    metrics = [c for c in df.columns if c != key]
    keyed = df.select(
        F.lit(name).alias("profile"),
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
        *(F.col(c).cast("double").alias(c) for c in metrics),
    )
    return keyed.unpivot(["profile", "key"], metrics, "metric", "value")


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put several one-row results into one row without a cross join.

    Each frame contributes its own columns; the frames are stacked with the
    other columns NULL and folded with ``first(ignorenulls)``, a global
    aggregation over as many rows as there are frames.
    """
    stacked = one_row_frames[0]
    for frame in one_row_frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    columns = [c for frame in one_row_frames for c in frame.columns]
    return stacked.agg(*(F.first(c, ignorenulls=True).alias(c) for c in columns))
