"""Approximate marketplace metrics for large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_keys
from martspark.plans.analytics import one_row_per_order

# A zip prefix is heavy when it holds at least this share of all raw points.
HEAVY_ZIP_SHARE = 0.01


def approx_distinct_buyers_by_state(stg_customers_df: DataFrame) -> DataFrame:
    """Estimated distinct buyer persons per state (NULL state is a group)."""
    return approx_distinct_by(stg_customers_df, ["customer_state"], "customer_unique_id", "buyers")


def approx_delivery_days_quantiles(orders_with_state: DataFrame) -> DataFrame:
    """Delivered orders and approximate median and 90th percentile of delivery days per state."""
    delivered = one_row_per_order(
        orders_with_state.where(F.col("delivery_days").isNotNull()).select(
            "order_id", "customer_state", "delivery_days"
        )
    )
    q = approx_quantiles_by(
        delivered,
        ["customer_state"],
        "delivery_days",
        {"p50_days": 0.5, "p90_days": 0.9},
        "delivered_orders",
    )
    return q.select(
        "customer_state",
        "delivered_orders",
        F.col("p50_days").cast("int").alias("p50_days"),
        F.col("p90_days").cast("int").alias("p90_days"),
    )


def approx_heavy_zips(raw_geolocation: DataFrame) -> DataFrame:
    """Zip texts holding at least 1% of the raw points, with their point counts."""
    return heavy_keys(
        raw_geolocation, "geolocation_zip_code_prefix", "points", HEAVY_ZIP_SHARE
    )
