"""Small raw tables built by the tests: every column text, as in the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = {
    "raw_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
    ),
    "raw_order_items": (
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value",
    ),
    "raw_order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ),
    "raw_order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ),
    "raw_products": (
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    ),
    "raw_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "raw_geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ),
    "raw_category_translation": ("product_category_name", "product_category_name_english"),
}


def raw_frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    columns = RAW_COLUMNS[table]
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(rows, schema)


def raw_tables(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """All nine raw tables; tables not given are empty."""
    return {t: raw_frame(spark, t, rows.get(t.removeprefix("raw_"), [])) for t in RAW_COLUMNS}
