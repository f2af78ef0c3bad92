"""Keeping the stored order fact up to date as raw rows arrive, without rebuilding it.

The store is a folder that only grows.  Every delivery adds its staged rows and
the new versions of the orders that it touches; the rows of other orders stay as they
are.  A delivery counts from the moment it is listed, after all its files are written,
so one that was stopped leaves nothing that is read and can be applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martspark.operators.lookup import broadcast_if_small, materialize
from martspark.plans import core
from martspark.plans.staging import STAGING_MODELS

BUYERS = "stg_customers"
#: Staged tables with an order_id.
BY_ORDER = ("stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews")


def _applied(spark: SparkSession, folder: str) -> list[Row]:
    """Delivery and part (its folder name) of all deliveries that count; one short row each."""
    try:
        return spark.read.parquet(f"{folder}/applied").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _read(spark: SparkSession, folder: str, name: str, parts: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{folder}/{name}/{part}" for part in parts))


def apply_delivery(spark: SparkSession, folder: str, delivery: str, raw: Mapping[str, DataFrame]) -> bool:
    """Add the raw rows of ``delivery`` to the store in ``folder``; False if it was applied before.

    ``raw`` has the raw tables of orders, buyers, lines, payments and reviews.  Rows may
    come before or after the order they belong to.  Apply one delivery at a time.
    """
    applied = _applied(spark, folder)
    if delivery in {row.delivery for row in applied}:
        return False
    part = uuid.uuid4().hex
    parts = [row.part for row in applied] + [part]
    for name in (*BY_ORDER, BUYERS):
        table, stage = STAGING_MODELS[name]
        stage(raw[table]).write.parquet(f"{folder}/{name}/{part}")

    stored = {name: _read(spark, folder, name, parts) for name in (*BY_ORDER, BUYERS)}
    arrived = [_read(spark, folder, name, [part]).select("order_id") for name in BY_ORDER]
    buyers = _read(spark, folder, BUYERS, [part]).select("customer_id").distinct()
    arrived.append(stored["stg_orders"].join(buyers, "customer_id", "left_semi").select("order_id"))
    touched = broadcast_if_small(materialize(reduce(DataFrame.union, arrived).where("order_id is not null").distinct()))
    current = {name: stored[name].join(touched, "order_id", "left_semi") for name in BY_ORDER}
    current["stg_orders"] = current["stg_orders"].dropDuplicates(["order_id"])  # repeated rows are copies
    fact = core.build_fct_orders(current, stored[BUYERS])
    fact.withColumn("version", F.lit(len(parts))).write.parquet(f"{folder}/fct_orders/{part}")

    listed = spark.createDataFrame([(delivery, part)], "delivery string, part string").coalesce(1)
    listed.write.mode("append").parquet(f"{folder}/applied")
    return True


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every order in the store, with the columns of the order fact."""
    versions = _read(spark, folder, "fct_orders", [row.part for row in _applied(spark, folder)])
    columns = [name for name in versions.columns if name != "version"]
    latest = F.max_by(F.struct(*columns), "version").alias("latest")
    return versions.groupBy("order_id").agg(latest).select("latest.*")
