"""Cross-layer reconciliation: raw to staging, and core to BI.

Staging must keep every row except for the zip points, lose values only
where a cast fails, keep the share of expected NULLs and rename columns as
declared.  The BI views must match the order fact row for row and their
summaries must add up to the order count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.operators.profiling import side_by_side
from martspark.plans.staging import CAST_COLUMNS, RENAMES

# Staged view of each raw table for row-count reconciliation.  Zip points are
# consolidated, so only geolocation is expected to shrink.
ROW_COUNT_VIEWS = (
    ("raw_orders", "stg_orders"),
    ("raw_customers", "stg_customers"),
    ("raw_order_items", "stg_order_items"),
    ("raw_order_payments", "stg_order_payments"),
    ("raw_order_reviews", "stg_order_reviews"),
    ("raw_products", "stg_products"),
    ("raw_sellers", "stg_sellers"),
    ("raw_geolocation", "stg_geolocation"),
    ("raw_category_translation", "stg_category_translation"),
)
SHRINKING_TABLES = ("raw_geolocation",)

# Columns whose NULLs are expected and should keep their share through staging,
# as (view, raw table, column).
NULL_SHARE_COLUMNS = (
    ("stg_orders", "raw_orders", "order_delivered_customer_date"),
    ("stg_order_reviews", "raw_order_reviews", "review_comment_title"),
    ("stg_order_reviews", "raw_order_reviews", "review_comment_message"),
    ("stg_products", "raw_products", "product_category_name"),
)

# Columns the order view shares with the order fact.
FANOUT_COLUMNS = ("order_id", "order_status", "order_value", "is_late_delivery", "avg_review_score")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def recon_renames(spark: SparkSession, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Each declared rename: the new name is present and the old one gone.

    Reads only the staged views' schemas, so it runs no Spark job.
    """
    rows = [
        (view, raw_col, new_col, new_col in staged[view].columns, raw_col not in staged[view].columns)
        for view, raw_col, new_col in RENAMES
    ]
    return spark.createDataFrame(
        rows,
        "view_name string, raw_column string, staged_column string, "
        "present boolean, old_absent boolean",
    )


def recon_cast_loss(raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null values before and after each staging cast, and the number lost."""
    per_view: dict[str, list[tuple[str, str, str]]] = {}
    for view, table, raw_col, staged_col in CAST_COLUMNS:
        per_view.setdefault(view, []).append((table, raw_col, staged_col))
    parts = []
    for view, cols in per_view.items():
        table = cols[0][0]
        before = raw[table].agg(
            *(F.count(raw_col).alias(staged_col) for _, raw_col, staged_col in cols)
        ).unpivot([], [c for _, _, c in cols], "column_name", "raw_non_null")
        after = staged[view].agg(
            *(F.count(staged_col).alias(staged_col) for _, _, staged_col in cols)
        ).unpivot([], [c for _, _, c in cols], "column_name", "staged_non_null")
        parts.append(
            before.join(after, "column_name").select(
                F.lit(view).alias("view_name"),
                "column_name",
                "raw_non_null",
                "staged_non_null",
                (F.col("raw_non_null") - F.col("staged_non_null")).alias("lost"),
            )
        )
    return _union(parts)


def _null_share(df: DataFrame, column: str) -> DataFrame:
    return df.agg(
        F.try_divide(
            F.count_if(F.col(column).isNull()).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("share")
    )


def recon_null_share(raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Share of NULLs of the expected-null columns in raw and staged data."""
    parts = []
    for view, table, column in NULL_SHARE_COLUMNS:
        before = _null_share(raw[table], column).select(F.col("share").alias("raw_null_share"))
        after = _null_share(staged[view], column).select(
            F.col("share").alias("staged_null_share")
        )
        parts.append(
            side_by_side(before, after).select(
                F.lit(view).alias("view_name"),
                F.lit(column).alias("column_name"),
                "raw_null_share",
                "staged_null_share",
                F.col("raw_null_share").eqNullSafe(F.col("staged_null_share")).alias("same"),
            )
        )
    return _union(parts)


def recon_row_counts(raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each raw table against its staged view; only geolocation should shrink."""
    parts = []
    for table, view in ROW_COUNT_VIEWS:
        before = raw[table].agg(F.count(F.lit(1)).alias("raw_rows"))
        after = staged[view].agg(F.count(F.lit(1)).alias("staged_rows"))
        parts.append(
            side_by_side(before, after).select(
                F.lit(table).alias("table_name"),
                "raw_rows",
                "staged_rows",
                (F.col("raw_rows") == F.col("staged_rows")).alias("matches"),
                F.lit(table not in SHRINKING_TABLES).alias("expected_match"),
            )
        )
    return _union(parts)


def recon_bi_fanout(bi_orders_df: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """The order view against the order fact, as multisets of the shared columns.

    Both sides are tagged and counted per distinct row in one aggregation,
    which is cheaper than two ``exceptAll`` passes and treats NULLs as equal.
    """
    cols = list(FANOUT_COLUMNS)
    tagged = fct_orders_df.select(*cols, F.lit(1).alias("in_fct"), F.lit(0).alias("in_bi")).unionByName(
        bi_orders_df.select(*cols, F.lit(0).alias("in_fct"), F.lit(1).alias("in_bi"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.sum("in_fct").alias("f"), F.sum("in_bi").alias("b")
    )
    totals = per_row.agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fct_rows"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bi_rows"),
        F.coalesce(F.sum(F.greatest(F.col("f") - F.col("b"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("only_in_fct"),
        F.coalesce(F.sum(F.greatest(F.col("b") - F.col("f"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("only_in_bi"),
    )
    return totals.select(
        "*",
        (
            (F.col("fct_rows") == F.col("bi_rows"))
            & (F.col("only_in_fct") == 0)
            & (F.col("only_in_bi") == 0)
        ).alias("passed"),
    )


def recon_delivery_totals(delivery_summary: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """The three delivery buckets add up to the fact's order count."""
    buckets = delivery_summary.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("bucket_total")
    )
    orders = fct_orders_df.agg(F.count("order_id").alias("fct_orders_count"))
    return side_by_side(buckets, orders).select(
        "bucket_total",
        "fct_orders_count",
        (F.col("bucket_total") == F.col("fct_orders_count")).alias("passed"),
    )


def recon_state_totals(state_summary: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """State totals add up to the fact's rows, with no unknown-state group."""
    states = state_summary.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("state_total"),
        F.coalesce(
            F.sum(F.when(F.col("customer_state").isNull(), F.col("total_orders"))), F.lit(0)
        )
        .cast("bigint")
        .alias("null_state_orders"),
        F.count("customer_state").alias("states"),
    )
    rows = fct_orders_df.agg(F.count(F.lit(1)).alias("fct_rows"))
    return side_by_side(states, rows).select(
        "state_total",
        "fct_rows",
        "null_state_orders",
        "states",
        (
            (F.col("state_total") == F.col("fct_rows")) & (F.col("null_state_orders") == 0)
        ).alias("passed"),
    )


def _report(name: str, df: DataFrame, subject: list[str], passed) -> DataFrame:
    subject_col = (
        F.concat_ws(".", *(F.col(c).cast("string") for c in subject)) if subject else F.lit(None)
    )
    return df.select(
        F.lit(name).alias("check_name"),
        subject_col.cast("string").alias("subject"),
        passed.alias("passed"),
        F.to_json(F.struct(*df.columns)).alias("details"),
    )


def reconcile_layers(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    staged: Mapping[str, DataFrame],
    fct_orders_df: DataFrame,
    bi_orders_df: DataFrame,
    delivery_summary: DataFrame,
    state_summary: DataFrame,
) -> DataFrame:
    """All seven reconciliation checks as one report.

    Columns: ``check_name``, ``subject`` (view/table and column checked),
    ``passed`` and ``details``, the check's own row as JSON.  A cast loss or
    a changed NULL share is reported as not passed so it can be reviewed.
    """
    return _union(
        [
            _report(
                "recon_renames",
                recon_renames(spark, staged),
                ["view_name", "staged_column"],
                F.col("present") & F.col("old_absent"),
            ),
            _report(
                "recon_cast_loss",
                recon_cast_loss(raw, staged),
                ["view_name", "column_name"],
                F.col("lost") == 0,
            ),
            _report(
                "recon_null_share",
                recon_null_share(raw, staged),
                ["view_name", "column_name"],
                F.col("same"),
            ),
            _report(
                "recon_row_counts",
                recon_row_counts(raw, staged),
                ["table_name"],
                F.col("matches") == F.col("expected_match"),
            ),
            _report(
                "recon_bi_fanout",
                recon_bi_fanout(bi_orders_df, fct_orders_df),
                [],
                F.col("passed"),
            ),
            _report(
                "recon_delivery_totals",
                recon_delivery_totals(delivery_summary, fct_orders_df),
                [],
                F.col("passed"),
            ),
            _report(
                "recon_state_totals",
                recon_state_totals(state_summary, fct_orders_df),
                [],
                F.col("passed"),
            ),
        ]
    )
