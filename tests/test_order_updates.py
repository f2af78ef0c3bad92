"""The order fact after several deliveries equals a full build, whatever their order."""

from __future__ import annotations

import pytest

from martspark.plans import order_updates
from tests.rawdata import raw_tables

ORDERS = [(n, f"c{n}", "delivered", "2018-01-01 00:00:00", None, None, None, None) for n in ("o1", "o2", "o3")]
BUYERS = [(f"c{n}", f"person {n}", "1", "x", "SP") for n in ("o1", "o2", "o3")]


def line(order: str, price: str) -> tuple:
    return (order, "1", "p", "s", None, price, "1.00")


DELIVERIES = {
    "first": {"orders": [ORDERS[0], ORDERS[1]], "customers": [BUYERS[0]], "order_items": [line("o1", "5.00"), line("o3", "7.00")]},
    "second": {
        "orders": [ORDERS[0], ORDERS[2]], "order_items": [line("o1", "5.00"), line("o9", "1.00"), line(None, "1.00")],
        "order_payments": [("o1", "1", "voucher", "1", "9.00")], "order_reviews": [("r", "o1", "4", None, None, None, None)],
    },
    "third": {"customers": [BUYERS[1], BUYERS[2]], "order_reviews": [("q", "o1", "1", None, None, None, None)]},
}


def test_untouched_orders_get_no_new_version(spark, tmp_path):
    folder = f"{tmp_path}/store"
    for name in ("first", "third"):
        order_updates.apply_delivery(spark, folder, name, raw_tables(spark, **DELIVERIES[name]))
    versions = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/fct_orders")
    assert sorted((row.order_id, row.version) for row in versions.collect()) == [("o1", 1), ("o1", 2), ("o2", 1), ("o2", 2)]
    order_updates.apply_delivery(spark, folder, "line", raw_tables(spark, order_items=[line("o2", "1.00")]))
    versions = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/fct_orders")
    assert [row.order_id for row in versions.where("version = 3").collect()] == ["o2"]
