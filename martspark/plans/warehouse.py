"""Building the layered warehouse: staging views, core tables, BI views, tests.

Staging and BI are published as views defined by SQL text, recomputed on
every read from the tables they name; the core star schema is stored.  The
fact tables are bucketed on ``order_id`` and the buyer dimension on
``customer_id``, so later joins of the two facts, and lookups of buyers,
read co-located buckets instead of shuffling the large side again.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.operators.lookup import materialize
from martspark.plans import bi, checks, core, staging
from martspark.sources.catalog import StoredTable, publish_view, replace_tables
from martspark.sources.raw import RAW_TABLES

log = logging.getLogger(__name__)

STAGING_VIEWS = tuple(staging.STAGING_MODELS)
CORE_TABLES = ("dim_customers", "dim_sellers", "dim_products", "fct_order_items", "fct_orders")
BI_VIEWS = tuple(bi.BI_VIEWS)

# Bucketing of stored core tables: (key column,) per table.
CORE_BUCKETS = {
    "dim_customers": "customer_id",
    "fct_order_items": "order_id",
    "fct_orders": "order_id",
}


def _counts(spark: SparkSession, names: list[tuple[str, str]], label: str) -> DataFrame:
    """Row count of each named table or view, as ``(label, row_count)`` rows."""
    parts = [
        spark.table(ref).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, ref in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def parquet_sources(data_dir: str) -> dict[str, str]:
    """SQL references to raw tables stored as ``<data_dir>/<table>.parquet``."""
    base = data_dir.rstrip("/")
    return {t: f"parquet.`{base}/{t}.parquet`" for t in RAW_TABLES}


def catalog_sources(database: str = "raw") -> dict[str, str]:
    """SQL references to raw tables of a catalog database."""
    return {t: f"`{database}`.`{t}`" for t in RAW_TABLES}


def build_staging_layer(
    spark: SparkSession, raw_sources: Mapping[str, str], database: str = "staging"
) -> DataFrame:
    """Publish the ten staging views of ``database`` over the raw tables; ``(view_name, row_count)``.

    ``raw_sources`` maps each raw table to a SQL reference (a catalog table
    or a ``parquet.`path``` reference).
    """
    for name, (table, _) in staging.STAGING_MODELS.items():
        source = raw_sources[table]
        columns = spark.sql(f"SELECT * FROM {source}").columns
        publish_view(spark, database, name, staging.staging_view_sql(name, source, columns))
    return _counts(spark, [(v, f"`{database}`.`{v}`") for v in STAGING_VIEWS], "view_name")


def core_models(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five core models over staged inputs; the zip lookup is computed once."""
    geo = materialize(staged["stg_geolocation"])
    dim_customers = core.dim_customers(staged["stg_customers"], geo)
    return {
        "dim_customers": dim_customers,
        "dim_sellers": core.dim_sellers(staged["stg_sellers"], geo),
        "dim_products": core.dim_products(staged["stg_products"], staged["stg_category_translation"]),
        "fct_order_items": core.fct_order_items(staged["stg_order_items"]),
        "fct_orders": core.build_fct_orders(dict(staged), dim_customers),
    }


def build_core_layer(
    spark: SparkSession,
    staged: Mapping[str, DataFrame],
    database: str = "core",
    buckets: int | None = None,
) -> DataFrame:
    """Write the five core tables, replacing earlier content; ``(table_name, row_count)``.

    ``buckets`` defaults to the session's shuffle partition count.
    """
    n = buckets if buckets is not None else int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = {name: StoredTable(df, CORE_BUCKETS.get(name)) for name, df in core_models(staged).items()}
    replace_tables(spark, database, tables, n)
    return _counts(spark, [(t, f"`{database}`.`{t}`") for t in CORE_TABLES], "table_name")


def core_tables(spark: SparkSession, database: str = "core") -> dict[str, DataFrame]:
    """The stored core tables, read back by name."""
    return {t: spark.table(f"`{database}`.`{t}`") for t in CORE_TABLES}


def build_bi_layer(
    spark: SparkSession, core_database: str = "core", database: str = "bi"
) -> DataFrame:
    """Publish the three BI views of ``database`` over the stored core tables; ``(view_name, row_count)``."""
    refs = {
        "fct_orders": f"`{core_database}`.`fct_orders`",
        "dim_customers": f"`{core_database}`.`dim_customers`",
    }
    for name, sql in bi.BI_VIEWS.items():
        publish_view(spark, database, name, sql.format(**refs))
    return _counts(spark, [(v, f"`{database}`.`{v}`") for v in BI_VIEWS], "view_name")


def staged_views(spark: SparkSession, database: str = "staging") -> dict[str, DataFrame]:
    """The published staging views."""
    return {v: spark.table(f"`{database}`.`{v}`") for v in STAGING_VIEWS}


def build_warehouse(
    spark: SparkSession,
    raw_sources: Mapping[str, str],
    core_database: str = "core",
    buckets: int | None = None,
) -> DataFrame:
    """Full build: staging views, core tables, BI views, then the core data tests.

    Returns ``(layer, model, row_count)`` for the eighteen published models.
    Test results are stored as ``<core_database>.core_test_results`` and
    failures are logged; they are reported, not raised, and do not undo
    the build.
    """
    staging_counts = build_staging_layer(spark, raw_sources)
    core_counts = build_core_layer(spark, staged_views(spark), core_database, buckets)
    bi_counts = build_bi_layer(spark, core_database)
    results = checks.core_test_suite(core_tables(spark, core_database))
    replace_tables(spark, core_database, {"core_test_results": StoredTable(results)})
    failed = (
        spark.table(f"`{core_database}`.`core_test_results`")
        .where(~F.col("passed"))
        .select("test_name", "failures")
        .collect()
    )
    for row in failed:
        log.warning("core data test failed: %s (%d failures)", row.test_name, row.failures)
    return (
        staging_counts.select(F.lit("staging").alias("layer"), F.col("view_name").alias("model"), "row_count")
        .unionByName(
            core_counts.select(F.lit("core").alias("layer"), F.col("table_name").alias("model"), "row_count")
        )
        .unionByName(
            bi_counts.select(F.lit("bi").alias("layer"), F.col("view_name").alias("model"), "row_count")
        )
    )
