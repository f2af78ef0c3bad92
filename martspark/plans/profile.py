"""Raw-layer profiling: eighteen quality queries on the text as received.

They run before any trim or cast and cover volume, completeness,
duplication, grain, validity, referential integrity and parseability.  Top
lists order by count and then by key, so ties resolve the same way on every
run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.parsing import (
    is_decimal_text,
    parse_timestamp,
)
from martspark.operators.profiling import (
    by_count_then_key,
    count_rows,
    missing_counts,
    to_long,
    top_keys,
    value_counts,
)
from martspark.sources.raw import RAW_TABLES

# The loose country box used for profiling, inclusive.  It is wider than the
# box staging keeps, so its count is not the number of points staging drops.
PROFILE_LAT_MIN, PROFILE_LAT_MAX = -34.0, 5.0
PROFILE_LNG_MIN, PROFILE_LNG_MAX = -74.0, -34.0


def profile_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each raw table, largest first, equal counts by name."""
    counts = [count_rows(raw[name], "table_name", name, "row_count") for name in RAW_TABLES]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out.orderBy(F.col("row_count").desc(), F.col("table_name").asc())


def profile_order_nulls(raw_orders: DataFrame) -> DataFrame:
    """Orders, and those missing approval, customer delivery and carrier times."""
    return missing_counts(
        raw_orders,
        "total",
        {
            "missing_approved": "order_approved_at",
            "missing_delivered": "order_delivered_customer_date",
            "missing_shipped": "order_delivered_carrier_date",
        },
    )


def profile_order_status(raw_orders: DataFrame) -> DataFrame:
    """Rows per exact status text, most frequent first."""
    return value_counts(raw_orders, "order_status", "rows").orderBy(
        *by_count_then_key("rows", "order_status")
    )


def profile_product_nulls(raw_products: DataFrame) -> DataFrame:
    """Products, and those missing category and weight."""
    return missing_counts(
        raw_products,
        "total",
        {"missing_category": "product_category_name", "missing_weight": "product_weight_g"},
    )


def profile_review_nulls(raw_order_reviews: DataFrame) -> DataFrame:
    """Reviews, and those missing comment title and message."""
    return missing_counts(
        raw_order_reviews,
        "total",
        {"missing_title": "review_comment_title", "missing_message": "review_comment_message"},
    )


def profile_geo_duplication(raw_geolocation: DataFrame) -> DataFrame:
    """Rows, distinct zip texts and rows per zip."""
    counted = raw_geolocation.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("geolocation_zip_code_prefix").alias("unique_zips"),
    )
    return counted.select(
        "total_rows",
        "unique_zips",
        F.try_divide(
            F.col("total_rows").cast("double"), F.col("unique_zips").cast("double")
        ).alias("avg_rows_per_zip"),
    )


def profile_geo_top_zips(raw_geolocation: DataFrame) -> DataFrame:
    """The ten zip texts with the most raw points."""
    return top_keys(raw_geolocation, "geolocation_zip_code_prefix", "repeats", 10)


def profile_duplicate_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """The ten review ids seen most often, among those seen more than once."""
    return top_keys(raw_order_reviews, "review_id", "times", 10, min_count=2)


def profile_customer_grain(raw_customers: DataFrame) -> DataFrame:
    """Buyer records versus distinct record ids and distinct persons."""
    return raw_customers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customer_id_distinct"),
        F.count_distinct("customer_unique_id").alias("real_customers"),
    )


def profile_lines_per_order(raw_order_items: DataFrame) -> DataFrame:
    """The ten orders with the most raw lines."""
    return top_keys(raw_order_items, "order_id", "lines", 10)


def profile_multi_payments(raw_order_payments: DataFrame) -> DataFrame:
    """The ten orders with the most payments, among those paid more than once."""
    return top_keys(raw_order_payments, "order_id", "payments", 10, min_count=2)


def profile_payment_types(raw_order_payments: DataFrame) -> DataFrame:
    """Rows per exact payment type text, most frequent first."""
    return value_counts(raw_order_payments, "payment_type", "rows").orderBy(
        *by_count_then_key("rows", "payment_type")
    )


def profile_installments(raw_order_payments: DataFrame) -> DataFrame:
    """Rows per exact instalment text, in numeric order, non-numbers last."""
    counts = value_counts(raw_order_payments, "payment_installments", "rows")
    return counts.orderBy(
        F.col("payment_installments").try_cast("double").asc_nulls_last(),
        F.col("payment_installments").asc_nulls_last(),
    )


def profile_geo_out_of_bounds(raw_geolocation: DataFrame) -> DataFrame:
    """Points whose lat or lng, read as a double, falls outside the loose box.

    A coordinate that does not parse gives no verdict of its own: the row
    counts only when the other coordinate is outside.
    """
    lat = F.col("geolocation_lat").try_cast("double")
    lng = F.col("geolocation_lng").try_cast("double")
    outside = ~lat.between(PROFILE_LAT_MIN, PROFILE_LAT_MAX) | ~lng.between(
        PROFILE_LNG_MIN, PROFILE_LNG_MAX
    )
    return raw_geolocation.agg(F.count_if(outside).alias("coords_outside"))


def translation_name_column(raw_category_translation: DataFrame) -> str:
    """The Portuguese category column, with or without a byte-order-mark prefix."""
    names = {c.lower(): c for c in raw_category_translation.columns}
    found = names.get("product_category_name") or names.get("_product_category_name")
    if found is None:
        raise ValueError(f"no category column in {raw_category_translation.columns}")
    return found


def profile_untranslated_categories(
    raw_products: DataFrame, raw_category_translation: DataFrame
) -> DataFrame:
    """Distinct non-null product categories with no translation of exactly that text."""
    source = translation_name_column(raw_category_translation)
    translated = raw_category_translation.select(
        F.col(f"`{source}`").alias("product_category_name")
    ).distinct()
    categories = (
        raw_products.select("product_category_name")
        .where(F.col("product_category_name").isNotNull())
        .distinct()
    )
    return categories.join(translated, "product_category_name", "left_anti")


def profile_orphan_items(raw_order_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Lines whose order id matches no raw order, NULL order ids included.

    Lines are first counted per order id, so a hot or NULL order id reaches
    the anti join as a single row.
    """
    per_order = raw_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    known = raw_orders.select("order_id").distinct()
    orphans = per_order.join(known, "order_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("items_without_order"))


def profile_timestamp_parse(raw_orders: DataFrame) -> DataFrame:
    """Purchase times present and parseable."""
    return raw_orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("order_purchase_timestamp").alias("non_null_text"),
        F.count(parse_timestamp("order_purchase_timestamp")).alias("parses_ok"),
    )


def profile_numeric_parse(raw_order_items: DataFrame) -> DataFrame:
    """Prices and freight values that read as decimal numbers."""
    return raw_order_items.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_decimal_text("price")).alias("price_ok"),
        F.count_if(is_decimal_text("freight_value")).alias("freight_ok"),
    )


def profile_raw_layer(raw: Mapping[str, DataFrame]) -> DataFrame:
    """All eighteen profiles as one long report: ``profile, key, metric, value``.

    ``key`` is the grouping value of per-key profiles (a table, status, zip,
    id or category) and NULL for one-row profiles.
    """
    parts = [
        to_long(profile_row_counts(raw), "profile_row_counts", "table_name"),
        to_long(profile_order_nulls(raw["raw_orders"]), "profile_order_nulls"),
        to_long(profile_order_status(raw["raw_orders"]), "profile_order_status", "order_status"),
        to_long(profile_product_nulls(raw["raw_products"]), "profile_product_nulls"),
        to_long(profile_review_nulls(raw["raw_order_reviews"]), "profile_review_nulls"),
        to_long(profile_geo_duplication(raw["raw_geolocation"]), "profile_geo_duplication"),
        to_long(
            profile_geo_top_zips(raw["raw_geolocation"]),
            "profile_geo_top_zips",
            "geolocation_zip_code_prefix",
        ),
        to_long(
            profile_duplicate_reviews(raw["raw_order_reviews"]),
            "profile_duplicate_reviews",
            "review_id",
        ),
        to_long(profile_customer_grain(raw["raw_customers"]), "profile_customer_grain"),
        to_long(
            profile_lines_per_order(raw["raw_order_items"]), "profile_lines_per_order", "order_id"
        ),
        to_long(
            profile_multi_payments(raw["raw_order_payments"]), "profile_multi_payments", "order_id"
        ),
        to_long(
            profile_payment_types(raw["raw_order_payments"]), "profile_payment_types", "payment_type"
        ),
        to_long(
            profile_installments(raw["raw_order_payments"]),
            "profile_installments",
            "payment_installments",
        ),
        to_long(profile_geo_out_of_bounds(raw["raw_geolocation"]), "profile_geo_out_of_bounds"),
        to_long(
            profile_untranslated_categories(raw["raw_products"], raw["raw_category_translation"])
            .withColumn("untranslated", F.lit(1)),
            "profile_untranslated_categories",
            "product_category_name",
        ),
        to_long(
            profile_orphan_items(raw["raw_order_items"], raw["raw_orders"]), "profile_orphan_items"
        ),
        to_long(profile_timestamp_parse(raw["raw_orders"]), "profile_timestamp_parse"),
        to_long(profile_numeric_parse(raw["raw_order_items"]), "profile_numeric_parse"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
