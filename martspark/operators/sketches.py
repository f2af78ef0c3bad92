"""Approximate aggregates with bounded error and bounded state per group.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles both merge
partial sketches map-side, so a group holding a large share of the rows
never gathers its values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.  1% keeps a 5%
# error bound five standard deviations away.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, out: str, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated number of distinct ``column`` values per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(out))


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: dict[str, float],
    count_col: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``column`` per group.

    Each quantile is an actual value of the group.
    """
    probs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx(column, probs, accuracy).alias("_q"),
    )
    return agg.select(
        *keys,
        count_col,
        *(F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def heavy_keys(df: DataFrame, key: str, out: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Rows are counted per key with a map-side partial step (the result is one
    row per distinct key) and compared with the table's row count, taken
    once as a scalar.  The counts are exact, well inside any error bound a
    sketch would allow.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= F.lit(min_share * total))
