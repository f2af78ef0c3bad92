"""The nineteen data tests declared on the core tables.

Four unique keys, ten not-null columns, four relationships and the grain of
the order line fact.  Each check returns its violations; the suite reduces
them to one row per test, and only those nineteen rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.operators.constraints import (
    grain_violations,
    null_counts,
    orphan_keys,
    unique_violations,
)
from martspark.operators.lookup import materialize

# Declared tests, in the order they are reported.
UNIQUE_KEYS = (
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_id"),
    ("fct_orders", "order_id"),
)

NOT_NULL_COLUMNS = (
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_id"),
    ("fct_order_items", "order_id"),
    ("fct_order_items", "order_item_id"),
    ("fct_order_items", "product_id"),
    ("fct_order_items", "seller_id"),
    ("fct_orders", "order_id"),
    ("fct_orders", "customer_id"),
    ("fct_orders", "order_value"),
)

# (child table, child column, parent table, parent column)
RELATIONSHIPS = (
    ("fct_order_items", "order_id", "fct_orders", "order_id"),
    ("fct_order_items", "product_id", "dim_products", "product_id"),
    ("fct_order_items", "seller_id", "dim_sellers", "seller_id"),
    ("fct_orders", "customer_id", "dim_customers", "customer_id"),
)

GRAIN = ("fct_order_items", ("order_id", "order_item_id"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_unique(core: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated non-null values of the four declared unique keys."""
    return _union(
        [
            unique_violations(core[table], column).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "occurrences",
            )
            for table, column in UNIQUE_KEYS
        ]
    )


def check_not_null(core: Mapping[str, DataFrame]) -> DataFrame:
    """NULL rows of each of the ten declared not-null columns, one pass per table."""
    tables: dict[str, list[str]] = {}
    for table, column in NOT_NULL_COLUMNS:
        tables.setdefault(table, []).append(column)
    return _union(
        [
            null_counts(core[table], columns).select(
                F.lit(table).alias("table_name"),
                "column_name",
                "null_rows",
                (F.col("null_rows") == 0).alias("passed"),
            )
            for table, columns in tables.items()
        ]
    )


def check_relationships(core: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null child keys of the core facts that have no parent row."""
    return _union(
        [
            orphan_keys(core[child], column, core[parent], parent_column).select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "child_rows",
            )
            for child, column, parent, parent_column in RELATIONSHIPS
        ]
    )


def check_order_item_grain(fct_order_items: DataFrame) -> DataFrame:
    """Repeated (order_id, order_item_id) pairs with their row count."""
    return grain_violations(fct_order_items, list(GRAIN[1]))


def _test_row(kind: str, table: str, columns: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(f"{kind}:{table}.{columns}").alias("test_name"),
        F.lit(table).alias("table_name"),
        F.lit(columns).alias("column_names"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def tested_columns(core: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The core tables with the columns that the tests read, each computed once.

    Nineteen tests read five tables; without this each would build its tables anew.
    """
    used = {*UNIQUE_KEYS, *NOT_NULL_COLUMNS, *((GRAIN[0], column) for column in GRAIN[1])}
    for child, column, parent, parent_column in RELATIONSHIPS:
        used |= {(child, column), (parent, parent_column)}
    return {
        name: materialize(table.select(*sorted(column for of, column in used if of == name)))
        for name, table in core.items()
    }


def core_test_suite(core: Mapping[str, DataFrame]) -> DataFrame:
    """All nineteen tests as one table: test, table, columns, failures and pass.

    Failures are repeated values for unique tests, NULL rows for not-null
    tests, child rows without a parent for relationships and repeated pairs
    for the grain test.
    """
    rows = []
    for table, column in UNIQUE_KEYS:
        failures = unique_violations(core[table], column).agg(
            F.count(F.lit(1)).alias("failures")
        )
        rows.append(_test_row("unique", table, column, failures))
    rows.append(
        check_not_null(core).select(
            F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias(
                "test_name"
            ),
            "table_name",
            F.col("column_name").alias("column_names"),
            F.col("null_rows").alias("failures"),
            "passed",
        )
    )
    for child, column, parent, parent_column in RELATIONSHIPS:
        failures = orphan_keys(core[child], column, core[parent], parent_column).agg(
            F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures")
        )
        rows.append(_test_row("relationships", child, column, failures))
    table, columns = GRAIN
    failures = grain_violations(core[table], list(columns)).agg(
        F.count(F.lit(1)).alias("failures")
    )
    rows.append(_test_row("grain", table, ",".join(columns), failures))
    return _union(rows)
