"""Setting aside the fact rows that break the core data tests, so that the rest passes them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.operators.lookup import lookup_join, materialize
from martspark.plans import checks
from martspark.sources.catalog import StoredTable, replace_tables


def _known(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` with a column ``known_<column>``, true where ``keys`` has the value."""
    parents = materialize(keys.select(column).distinct()).withColumn(f"known_{column}", F.lit(True))
    return lookup_join(rows, parents, column)


def _judged(rows: DataFrame, reason: Column, keys: list[str]) -> DataFrame:
    """``rows`` with the reason to set them aside; of the others all but one row of each key are repeated.

    Only rows without another reason are grouped by key, as many bad rows may share one.
    """
    judged = materialize(rows.withColumn("reason", reason))
    good = judged.where("reason is null")
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    good = good.withColumn("number", number).withColumn("reason", F.when(F.col("number") > 1, "repeated")).drop("number")
    return materialize(judged.where("reason is not null").unionByName(good))


def judge_facts(core: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Both facts with a column ``reason``: NULL for rows that stay, else the first test they break.

    Orders need a known buyer and are kept once for each id.  Lines need an order that
    is kept, a known product and seller, and are kept once for each order and line number.
    """
    orders, lines = core["fct_orders"], core["fct_order_items"]
    unknown = F.when(F.col("known_customer_id").isNull(), "unknown_customer")
    judged_orders = _judged(_known(orders, core["dim_customers"], "customer_id"), unknown, ["order_id"])
    kept = judged_orders.where("reason is null")
    linked = _known(lines, kept, "order_id")
    linked = _known(_known(linked, core["dim_products"], "product_id"), core["dim_sellers"], "seller_id")
    reason = (
        F.when(F.col("order_id").isNull(), "missing_order")
        .when(F.col("known_order_id").isNull(), "unknown_order")
        .when(F.col("known_product_id").isNull(), "unknown_product")
        .when(F.col("known_seller_id").isNull(), "unknown_seller")
    )
    judged_lines = _judged(linked, reason, ["order_id", "order_item_id"])
    return {
        "fct_orders": judged_orders.select(*orders.columns, "reason"),
        "fct_order_items": judged_lines.select(*lines.columns, "reason"),
    }


def quarantine_core_rows(spark: SparkSession, core: Mapping[str, DataFrame], database: str = "clean") -> DataFrame:
    """Store the facts without the rows that break their tests; returns the rows set aside.

    ``database`` gets both facts, the rows set aside from each with all their
    columns and the reason (``<fact>_quarantine``), and the results of the data tests on
    what was kept (``core_test_results``).  Earlier content is replaced.
    """
    tables = {}
    for name, judged in judge_facts(core).items():
        tables[name] = StoredTable(judged.where("reason is null").drop("reason"))
        tables[f"{name}_quarantine"] = StoredTable(judged.where("reason is not null"))
    replace_tables(spark, database, tables)
    facts = {name: spark.table(f"`{database}`.`{name}`") for name in ("fct_orders", "fct_order_items")}
    results = checks.core_test_suite(checks.tested_columns({**core, **facts}))
    replace_tables(spark, database, {"core_test_results": StoredTable(results)})
    orders, lines = (spark.table(f"`{database}`.`{name}_quarantine`") for name in facts)
    return orders.select(
        F.lit("fct_orders").alias("table_name"), "order_id", F.lit(None).cast("string").alias("order_item_id"), "reason"
    ).union(lines.select(F.lit("fct_order_items"), "order_id", "order_item_id", "reason"))
