"""Each job against reference SQL stating what it returns, on sample and odd tables."""

from __future__ import annotations

import pytest

from martspark import jobs
from martspark.plans import analytics, bi, staging
from martspark.plans.staging import with_staging
from tests.reference import assert_same_rows, duckdb_rows

CASES = {
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_sellers": (jobs.stg_sellers, staging.STG_SELLERS_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "stg_order_items": (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    "stg_order_payments": (jobs.stg_order_payments, staging.STG_ORDER_PAYMENTS_SQL),
    "stg_order_reviews": (jobs.stg_order_reviews, staging.STG_ORDER_REVIEWS_SQL),
    "stg_geo_points": (jobs.stg_geo_points, staging.STG_GEO_POINTS_SQL),
    "stg_geolocation": (jobs.stg_geolocation, staging.STG_GEOLOCATION_SQL),
    "stg_category_translation": (jobs.stg_category_translation, staging.STG_CATEGORY_TRANSLATION_SQL),
    "delivery_satisfaction_entry": (
        jobs.delivery_satisfaction_entry,
        with_staging(bi.DELIVERY_SATISFACTION_FROM_RAW_SQL),
    ),
    "payment_mix_by_month": (jobs.payment_mix_by_month, with_staging(analytics.PAYMENT_MIX_BY_MONTH_SQL)),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
