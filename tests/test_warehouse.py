"""Layered builds: staging views follow raw tables, BI views read stored core tables."""

from __future__ import annotations

import tempfile

from martspark.plans import warehouse
from martspark.sources.raw import RAW_TABLES, read_raw_tables


def test_full_build_and_live_views(spark, data_root):
    sample = f"{data_root}/sf0.001"
    db = "raw_build_test"
    folder = tempfile.mkdtemp(prefix="build-", dir="/tmp")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}/raw'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS core_test LOCATION '{folder}/core'")
    raw = read_raw_tables(spark, sample)
    for table in RAW_TABLES:
        raw[table].write.mode("overwrite").saveAsTable(f"{db}.{table}")
    out = warehouse.build_warehouse(spark, warehouse.catalog_sources(db), "core_test", buckets=4)
    counts = {(r.layer, r.model): r.row_count for r in out.collect()}
    assert len(counts) == 18
    assert counts[("core", "fct_orders")] == raw["raw_orders"].count()
    assert counts[("staging", "stg_geolocation")] < raw["raw_geolocation"].count()
    results = spark.table("core_test.core_test_results").collect()
    assert len(results) == 19

    # Reload a raw table: the staging view reads the new files at read time.
    spark.table(f"{db}.raw_orders").limit(10).write.mode("overwrite").saveAsTable(f"{db}.tmp_orders")
    spark.table(f"{db}.tmp_orders").write.mode("overwrite").saveAsTable(f"{db}.raw_orders")
    assert spark.table("staging.stg_orders").count() == 10

    # BI views read the stored core tables only.
    plan = spark.newSession().table("bi.bi_orders")._jdf.queryExecution().analyzed().toString()
    assert "core_test" in plan and "raw_build_test" not in plan
    assert spark.newSession().table("bi.bi_orders").count() == counts[("core", "fct_orders")]


def test_core_tables_replace_what_earlier_runs_left(spark, data_root):
    from martspark import jobs

    for folder in ("sf0.001", "sf0.01", "sf0.001"):
        orders = read_raw_tables(spark, f"{data_root}/{folder}")["raw_orders"].count()
        counts = {r.view_name: r.row_count for r in jobs.build_bi_layer(spark, f"{data_root}/{folder}").collect()}
        assert counts["bi_orders"] == orders


def test_a_failed_write_leaves_the_old_tables(spark):
    from pyspark.sql import functions as F

    from martspark.sources.catalog import StoredTable, replace_tables

    def store(rows):
        replace_tables(spark, "replace_test", {"one": StoredTable(rows), "two": StoredTable(rows, "id")}, 2)

    store(spark.range(3))
    store(spark.range(5))
    try:
        store(spark.range(7).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    except Exception:
        pass
    assert [spark.table(f"replace_test.{name}").count() for name in ("one", "two")] == [5, 5]
    assert len(spark.catalog.listTables("replace_test")) == 2
