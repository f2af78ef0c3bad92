"""Collapse repeated observations of a key into one representative row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consolidate(
    df: DataFrame,
    key: str,
    means: Sequence[str] = (),
    modes: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: the mean of each ``means`` column and the most
    frequent value of each ``modes`` column.

    Modes are chosen independently per column; NULL values are not
    candidates and ties go to the smallest value.  Repeated observations
    weigh again in both.  A NULL key forms its own group.

    Rows are first counted per combination of key and ``modes``, which is a
    hash aggregation with a map-side partial step.  A key with a large share of
    the rows so reaches the shuffle as a few rows of each input partition, and
    the most frequent values are found among these counts.
    """
    sums = [F.sum(c).alias(f"__sum_{c}") for c in means] + [F.count(c).alias(f"__count_{c}") for c in means]
    counted = df.groupBy(key, *modes).agg(F.count(F.lit(1)).alias("__rows"), *sums)
    measures = [name for c in means for name in (f"__sum_{c}", f"__count_{c}")]

    # One row for each value of each column; the sums go with the first of them.
    values = [
        F.struct(
            F.lit(place).alias("column"), value.alias("value"), F.col("__rows").alias("rows"),
            *((F.col(name) if place == 0 else F.lit(None)).alias(name) for name in measures),
        )
        for place, value in enumerate([F.lit(None).cast("string"), *(F.col(c).cast("string") for c in modes)])
    ]
    apart = counted.select(key, F.explode(F.array(*values)).alias("at")).select(key, "at.*")
    per_value = apart.groupBy(key, "column", "value").agg(
        F.sum("rows").alias("rows"), *(F.sum(name).alias(name) for name in measures)
    )
    best = [
        F.min(
            F.when((F.col("column") == place) & F.col("value").isNotNull(), F.struct(-F.col("rows"), F.col("value")))
        )["value"].cast(df.schema[c].dataType).alias(c)
        for place, c in enumerate(modes, 1)
    ]
    averages = [F.try_divide(F.sum(f"__sum_{c}"), F.sum(f"__count_{c}")).alias(c) for c in means]
    return per_value.groupBy(key).agg(*averages, *best)
