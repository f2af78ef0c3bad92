"""The nine raw marketplace tables.

A raw table holds the text of one source file as received: every column is
a nullable string.  Tables are read from a folder of Parquet tables named
``<table>.parquet`` or from a catalog database; either way the result is a
plain DataFrame, so every model downstream is agnostic of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables, in load order.
RAW_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_products",
    "raw_sellers",
    "raw_geolocation",
    "raw_category_translation",
)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All nine raw tables from a folder of Parquet tables (lazy)."""
    return {name: read_raw_table(spark, data_dir, name) for name in RAW_TABLES}


def read_catalog_tables(spark: SparkSession, database: str = "raw") -> dict[str, DataFrame]:
    """All nine raw tables from a catalog database, as written by the loader."""
    return {name: spark.table(f"{database}.{name}") for name in RAW_TABLES}
