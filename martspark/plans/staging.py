"""Staging layer: one raw table in, one typed and trimmed table out.

Each model selects its columns explicitly, so lineage columns added at load
time drop out and the schema is fixed whatever the raw header carried.  A
failed parse gives NULL and keeps the row; ids pass through untouched.  Only
the zip-point models change the row count: ``stg_geo_points`` drops points
outside the country's box and ``stg_geolocation`` keeps one row per zip.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.parsing import (
    MONEY_PATTERN,
    TIMESTAMP_PATTERN,
    coordinate_sql,
    integer_sql,
    money_sql,
    quote,
    timestamp_sql,
    trim_sql,
)
from martspark.operators.consolidate import consolidate

# The country's coordinate box used to keep zip points, inclusive, tested on
# the values rounded to six places.
LAT_MIN, LAT_MAX = Decimal("-33.75"), Decimal("5.27")
LNG_MIN, LNG_MAX = Decimal("-73.99"), Decimal("-28.85")

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)

# Renames that staging performs, as (view, raw column, staged column).
RENAMES = (
    ("stg_products", "product_name_lenght", "product_name_length"),
    ("stg_products", "product_description_lenght", "product_description_length"),
    ("stg_geo_points", "geolocation_zip_code_prefix", "zip_code_prefix"),
    ("stg_geo_points", "geolocation_lat", "lat"),
    ("stg_geo_points", "geolocation_lng", "lng"),
    ("stg_geo_points", "geolocation_city", "city"),
    ("stg_geo_points", "geolocation_state", "state"),
)

# Typed columns of the row-preserving views, as (view, raw table, raw column,
# staged column).
CAST_COLUMNS = (
    *(("stg_orders", "raw_orders", c, c) for c in ORDER_TIMES),
    ("stg_customers", "raw_customers", "customer_zip_code_prefix", "customer_zip_code_prefix"),
    ("stg_sellers", "raw_sellers", "seller_zip_code_prefix", "seller_zip_code_prefix"),
    *(("stg_products", "raw_products", raw, staged) for raw, staged in PRODUCT_MEASURES),
    ("stg_order_items", "raw_order_items", "shipping_limit_date", "shipping_limit_date"),
    ("stg_order_items", "raw_order_items", "price", "price"),
    ("stg_order_items", "raw_order_items", "freight_value", "freight_value"),
    ("stg_order_payments", "raw_order_payments", "payment_installments", "payment_installments"),
    ("stg_order_payments", "raw_order_payments", "payment_value", "payment_value"),
    ("stg_order_reviews", "raw_order_reviews", "review_score", "review_score"),
    ("stg_order_reviews", "raw_order_reviews", "review_creation_date", "review_creation_date"),
    ("stg_order_reviews", "raw_order_reviews", "review_answer_timestamp", "review_answer_timestamp"),
)


def render(spec: Sequence[tuple[str, str]]) -> list[str]:
    """``expression AS name`` items of a projection spec."""
    return [f"{expr} AS {quote(name)}" for name, expr in spec]


def view_sql(spec: Sequence[tuple[str, str]], source: str, where: str | None = None) -> str:
    """The SELECT of a published view applying ``spec`` to table ``source``."""
    sql = f"SELECT {', '.join(render(spec))} FROM {source}"
    return f"{sql} WHERE {where}" if where else sql


def keep(name: str) -> tuple[str, str]:
    return (name, quote(name))


# Projection specs: (output column, SQL expression over the raw columns).  The
# same spec builds the DataFrame model and the SQL of the published view.
ORDERS_SPEC = (
    keep("order_id"),
    keep("customer_id"),
    ("order_status", trim_sql("order_status")),
    *((c, timestamp_sql(c)) for c in ORDER_TIMES),
)

CUSTOMERS_SPEC = (
    keep("customer_id"),
    keep("customer_unique_id"),
    ("customer_zip_code_prefix", integer_sql("customer_zip_code_prefix")),
    ("customer_city", trim_sql("customer_city")),
    ("customer_state", trim_sql("customer_state")),
)

SELLERS_SPEC = (
    keep("seller_id"),
    ("seller_zip_code_prefix", integer_sql("seller_zip_code_prefix")),
    ("seller_city", trim_sql("seller_city")),
    ("seller_state", trim_sql("seller_state")),
)

PRODUCTS_SPEC = (
    keep("product_id"),
    ("product_category_name", trim_sql("product_category_name")),
    *((staged, integer_sql(raw)) for raw, staged in PRODUCT_MEASURES),
)

ORDER_ITEMS_SPEC = (
    keep("order_id"),
    keep("order_item_id"),
    keep("product_id"),
    keep("seller_id"),
    ("shipping_limit_date", timestamp_sql("shipping_limit_date")),
    ("price", money_sql("price")),
    ("freight_value", money_sql("freight_value")),
)

ORDER_PAYMENTS_SPEC = (
    keep("order_id"),
    keep("payment_sequential"),
    ("payment_type", trim_sql("payment_type")),
    ("payment_installments", integer_sql("payment_installments")),
    ("payment_value", money_sql("payment_value")),
)

ORDER_REVIEWS_SPEC = (
    keep("review_id"),
    keep("order_id"),
    ("review_score", integer_sql("review_score")),
    ("review_comment_title", trim_sql("review_comment_title")),
    ("review_comment_message", trim_sql("review_comment_message")),
    ("review_creation_date", timestamp_sql("review_creation_date")),
    ("review_answer_timestamp", timestamp_sql("review_answer_timestamp")),
)

GEO_POINTS_SPEC = (
    ("zip_code_prefix", integer_sql("geolocation_zip_code_prefix")),
    ("lat", coordinate_sql("geolocation_lat")),
    ("lng", coordinate_sql("geolocation_lng")),
    ("city", trim_sql("geolocation_city")),
    ("state", trim_sql("geolocation_state")),
)

# Inclusive box test on the six-place values; a NULL coordinate fails it.
GEO_BOX_SQL = (
    f"lat BETWEEN {LAT_MIN} AND {LAT_MAX} AND lng BETWEEN {LNG_MIN} AND {LNG_MAX}"
)

CONSOLIDATED_GEO_SQL = (
    "SELECT zip_code_prefix, CAST(avg(lat) AS double) AS lat, CAST(avg(lng) AS double) AS lng, "
    "mode(city, true) AS city, mode(state, true) AS state FROM ({points}) GROUP BY zip_code_prefix"
)


def translation_spec(raw_columns: Sequence[str]) -> tuple[tuple[str, str], ...]:
    """Spec of the translation table; the Portuguese name may carry a byte-order-mark prefix.

    A header that began with a byte-order mark loads as
    ``_product_category_name``; either spelling is accepted.
    """
    names = {c.lower(): c for c in raw_columns}
    source = names.get("product_category_name") or names.get("_product_category_name")
    if source is None:
        raise ValueError(f"category translation needs a product_category_name column, got {list(raw_columns)}")
    return (
        ("product_category_name", trim_sql(source)),
        ("product_category_name_english", trim_sql("product_category_name_english")),
    )


def apply_spec(df: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Project ``df`` through a spec; the output schema is exactly the spec's."""
    return df.selectExpr(*render(spec))


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders: ids as given, status trimmed, five order times parsed."""
    return apply_spec(raw_orders, ORDERS_SPEC)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Buyer records: zip prefix as integer (leading zeros lost), city and state trimmed."""
    return apply_spec(raw_customers, CUSTOMERS_SPEC)


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers: zip prefix as integer, city and state trimmed."""
    return apply_spec(raw_sellers, SELLERS_SPEC)


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products: category trimmed, seven integer measures, misspelled lengths renamed."""
    return apply_spec(raw_products, PRODUCTS_SPEC)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order lines: shipping limit parsed, price and freight as money; line number stays text."""
    return apply_spec(raw_order_items, ORDER_ITEMS_SPEC)


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    """Payments: type trimmed, instalments as integer, value as money; sequence stays text."""
    return apply_spec(raw_order_payments, ORDER_PAYMENTS_SPEC)


def stg_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Reviews: score as integer (no range check), comments trimmed, times parsed.

    A message of only spaces becomes ``''``, not NULL.  No deduplication: a
    review id shared by several orders stays on each.
    """
    return apply_spec(raw_order_reviews, ORDER_REVIEWS_SPEC)


def stg_geo_points(raw_geolocation: DataFrame) -> DataFrame:
    """Zip points typed and renamed, kept only inside the country's box.

    The box is tested on the six-place values; a NULL coordinate drops the
    point.  Repeated identical points are all kept.
    """
    return apply_spec(raw_geolocation, GEO_POINTS_SPEC).where(GEO_BOX_SQL)


def consolidate_geo_points(points: DataFrame) -> DataFrame:
    """One row per zip prefix from kept points: mean coordinates, most frequent city and state."""
    return consolidate(
        points, "zip_code_prefix", means=("lat", "lng"), modes=("city", "state")
    ).select(
        "zip_code_prefix",
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
        "city",
        "state",
    )


def stg_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Zip points consolidated to one row per zip prefix (NULL zips form one group)."""
    return consolidate_geo_points(stg_geo_points(raw_geolocation))


def stg_category_translation(raw_category_translation: DataFrame) -> DataFrame:
    """Category names trimmed, under the name ``product_category_name``."""
    return apply_spec(
        raw_category_translation, translation_spec(raw_category_translation.columns)
    )


PROJECTIONS = {
    "stg_orders": ORDERS_SPEC,
    "stg_customers": CUSTOMERS_SPEC,
    "stg_sellers": SELLERS_SPEC,
    "stg_products": PRODUCTS_SPEC,
    "stg_order_items": ORDER_ITEMS_SPEC,
    "stg_order_payments": ORDER_PAYMENTS_SPEC,
    "stg_order_reviews": ORDER_REVIEWS_SPEC,
}


def staging_view_sql(name: str, raw_table: str, raw_columns: Sequence[str] = ()) -> str:
    """SQL of staging model ``name`` over the catalog table ``raw_table``.

    Views defined by SQL text are analysed again on every read, so they
    always see the raw table's current files.  ``raw_columns`` is needed for
    the translation table, whose first column name depends on its header.
    """
    if name in PROJECTIONS:
        return view_sql(PROJECTIONS[name], raw_table)
    if name == "stg_geo_points":
        return f"SELECT * FROM ({view_sql(GEO_POINTS_SPEC, raw_table)}) WHERE {GEO_BOX_SQL}"
    if name == "stg_geolocation":
        return CONSOLIDATED_GEO_SQL.format(points=staging_view_sql("stg_geo_points", raw_table))
    if name == "stg_category_translation":
        return view_sql(translation_spec(raw_columns), raw_table)
    raise KeyError(name)


STAGING_MODELS = {
    "stg_orders": ("raw_orders", stg_orders),
    "stg_customers": ("raw_customers", stg_customers),
    "stg_sellers": ("raw_sellers", stg_sellers),
    "stg_products": ("raw_products", stg_products),
    "stg_order_items": ("raw_order_items", stg_order_items),
    "stg_order_payments": ("raw_order_payments", stg_order_payments),
    "stg_order_reviews": ("raw_order_reviews", stg_order_reviews),
    "stg_geo_points": ("raw_geolocation", stg_geo_points),
    "stg_geolocation": ("raw_geolocation", stg_geolocation),
    "stg_category_translation": ("raw_category_translation", stg_category_translation),
}


def build_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All ten staging models over a mapping of raw tables (lazy)."""
    return {name: model(raw[table]) for name, (table, model) in STAGING_MODELS.items()}


# Reference SQL (DuckDB) stating what each staging model returns, over the raw
# tables registered as views under their own names.  Tests compare the models
# with it.
def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{TIMESTAMP_PATTERN}') "
        f"THEN TRY_CAST({c} AS TIMESTAMP) END"
    )


def _int(c: str) -> str:
    return f"TRY_CAST(TRY_CAST({c} AS DECIMAL(38,0)) AS BIGINT)"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{MONEY_PATTERN}') THEN TRY_CAST({c} AS DECIMAL(10,2)) END"


STG_ORDERS_SQL = f"""
SELECT order_id, customer_id, trim(order_status) AS order_status,
       {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_ts('order_approved_at')} AS order_approved_at,
       {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM raw_orders
"""

STG_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id,
       {_int('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       trim(customer_city) AS customer_city, trim(customer_state) AS customer_state
FROM raw_customers
"""

STG_SELLERS_SQL = f"""
SELECT seller_id, {_int('seller_zip_code_prefix')} AS seller_zip_code_prefix,
       trim(seller_city) AS seller_city, trim(seller_state) AS seller_state
FROM raw_sellers
"""

STG_PRODUCTS_SQL = f"""
SELECT product_id, trim(product_category_name) AS product_category_name,
       {_int('product_name_lenght')} AS product_name_length,
       {_int('product_description_lenght')} AS product_description_length,
       {_int('product_photos_qty')} AS product_photos_qty,
       {_int('product_weight_g')} AS product_weight_g,
       {_int('product_length_cm')} AS product_length_cm,
       {_int('product_height_cm')} AS product_height_cm,
       {_int('product_width_cm')} AS product_width_cm
FROM raw_products
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {_ts('shipping_limit_date')} AS shipping_limit_date,
       {_money('price')} AS price, {_money('freight_value')} AS freight_value
FROM raw_order_items
"""

STG_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, trim(payment_type) AS payment_type,
       {_int('payment_installments')} AS payment_installments,
       {_money('payment_value')} AS payment_value
FROM raw_order_payments
"""

STG_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id, {_int('review_score')} AS review_score,
       trim(review_comment_title) AS review_comment_title,
       trim(review_comment_message) AS review_comment_message,
       {_ts('review_creation_date')} AS review_creation_date,
       {_ts('review_answer_timestamp')} AS review_answer_timestamp
FROM raw_order_reviews
"""

STG_GEO_POINTS_SQL = f"""
SELECT * FROM (
  SELECT {_int('geolocation_zip_code_prefix')} AS zip_code_prefix,
         TRY_CAST(geolocation_lat AS DECIMAL(10,6)) AS lat,
         TRY_CAST(geolocation_lng AS DECIMAL(10,6)) AS lng,
         trim(geolocation_city) AS city, trim(geolocation_state) AS state
  FROM raw_geolocation)
WHERE lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.99 AND -28.85
"""

# Most frequent value per zip, ties to the smallest, NULL values not candidates.
STG_GEOLOCATION_SQL = f"""
WITH points AS ({STG_GEO_POINTS_SQL}),
means AS (
  SELECT zip_code_prefix, CAST(avg(lat) AS DOUBLE) AS lat, CAST(avg(lng) AS DOUBLE) AS lng
  FROM points GROUP BY zip_code_prefix),
cities AS (
  SELECT zip_code_prefix, city FROM (
    SELECT zip_code_prefix, city,
           row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, city) AS rn
    FROM points WHERE city IS NOT NULL GROUP BY zip_code_prefix, city) WHERE rn = 1),
states AS (
  SELECT zip_code_prefix, state FROM (
    SELECT zip_code_prefix, state,
           row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, state) AS rn
    FROM points WHERE state IS NOT NULL GROUP BY zip_code_prefix, state) WHERE rn = 1)
SELECT m.zip_code_prefix, m.lat, m.lng, c.city, s.state
FROM means m
LEFT JOIN cities c ON m.zip_code_prefix IS NOT DISTINCT FROM c.zip_code_prefix
LEFT JOIN states s ON m.zip_code_prefix IS NOT DISTINCT FROM s.zip_code_prefix
"""

STG_CATEGORY_TRANSLATION_SQL = """
SELECT trim(product_category_name) AS product_category_name,
       trim(product_category_name_english) AS product_category_name_english
FROM raw_category_translation
"""


def with_staging(sql: str, more: dict[str, str] | None = None) -> str:
    """Reference SQL ``sql`` preceded by every staging model, then ``more``, as named CTEs."""
    ctes = {
        "stg_orders": STG_ORDERS_SQL,
        "stg_customers": STG_CUSTOMERS_SQL,
        "stg_sellers": STG_SELLERS_SQL,
        "stg_products": STG_PRODUCTS_SQL,
        "stg_order_items": STG_ORDER_ITEMS_SQL,
        "stg_order_payments": STG_ORDER_PAYMENTS_SQL,
        "stg_order_reviews": STG_ORDER_REVIEWS_SQL,
        "stg_geo_points": STG_GEO_POINTS_SQL,
        "stg_geolocation": STG_GEOLOCATION_SQL,
        "stg_category_translation": STG_CATEGORY_TRANSLATION_SQL,
        **(more or {}),
    }
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes.items()) + "\n" + sql
