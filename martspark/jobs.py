"""Runnable jobs: each takes a session and a folder of raw Parquet tables.

Every job reads the raw tables it needs from ``<data_dir>/<table>.parquet``,
builds the models it depends on lazily and returns the result DataFrame;
nothing is collected.  These are the entry points a scheduler calls, one
per published model, check or report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.operators.lookup import materialize
from martspark.plans import (
    analytics,
    approx,
    bi,
    buyers,
    checks,
    cities,
    core,
    models,
    operations,
    profile,
    quarantine,
    reconcile,
    staging,
    warehouse,
)
from martspark.sources import csv_files
from martspark.sources.raw import read_raw_table, read_raw_tables


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, data_dir, name)


def _staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return staging.build_staging(read_raw_tables(spark, data_dir))


def _order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact carrying the buyer's state and city (one buyer exchange)."""
    return core.build_fct_orders(
        _staged(spark, data_dir), extra_buyer_columns=bi.BUYER_PLACE
    )


def _consolidated_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(staging.stg_geolocation(_raw(spark, data_dir, "raw_geolocation")))


# Staging ------------------------------------------------------------------

def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_orders(_raw(spark, data_dir, "raw_orders"))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_customers(_raw(spark, data_dir, "raw_customers"))


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_sellers(_raw(spark, data_dir, "raw_sellers"))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_products(_raw(spark, data_dir, "raw_products"))


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_order_items(_raw(spark, data_dir, "raw_order_items"))


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_order_payments(_raw(spark, data_dir, "raw_order_payments"))


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_order_reviews(_raw(spark, data_dir, "raw_order_reviews"))


def stg_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_geo_points(_raw(spark, data_dir, "raw_geolocation"))


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_geolocation(_raw(spark, data_dir, "raw_geolocation"))


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_category_translation(_raw(spark, data_dir, "raw_category_translation"))


# Star schema ---------------------------------------------------------------

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.dim_customers(stg_customers(spark, data_dir), _consolidated_geo(spark, data_dir))


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.dim_sellers(stg_sellers(spark, data_dir), _consolidated_geo(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.dim_products(
        stg_products(spark, data_dir), stg_category_translation(spark, data_dir)
    )


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.fct_order_items(stg_order_items(spark, data_dir))


def order_items_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.order_items_rollup(stg_order_items(spark, data_dir))


def order_payments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.order_payments_rollup(stg_order_payments(spark, data_dir))


def order_reviews_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.order_reviews_rollup(stg_order_reviews(spark, data_dir))


def order_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.order_delivery_days(stg_orders(spark, data_dir))


def order_late_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.order_late_flag(stg_orders(spark, data_dir))


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.build_fct_orders(_staged(spark, data_dir))


# BI views and KPIs -----------------------------------------------------------

def bi_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_orders(_order_view(spark, data_dir))


def bi_delivery_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_delivery_satisfaction(fct_orders(spark, data_dir))


def bi_reviews_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_reviews_by_state(_order_view(spark, data_dir))


def kpi_revenue_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.kpi_revenue_ticket(bi_orders(spark, data_dir))


def kpi_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.kpi_late_rate(bi_orders(spark, data_dir))


def kpi_avg_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.kpi_avg_review(bi_orders(spark, data_dir))


def delivery_satisfaction_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do late or missing deliveries get worse reviews?  From raw orders and reviews only."""
    return bi.delivery_satisfaction(
        stg_orders(spark, data_dir), order_reviews_rollup(spark, data_dir)
    )


# Core data tests -------------------------------------------------------------

def _core_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five core models built from raw, with the real dimensions."""
    staged = _staged(spark, data_dir)
    geo = materialize(staged["stg_geolocation"])
    dim_customers_df = core.dim_customers(staged["stg_customers"], geo)
    return {
        "dim_customers": dim_customers_df,
        "dim_sellers": core.dim_sellers(staged["stg_sellers"], geo),
        "dim_products": core.dim_products(
            staged["stg_products"], staged["stg_category_translation"]
        ),
        "fct_order_items": core.fct_order_items(staged["stg_order_items"]),
        "fct_orders": core.build_fct_orders(staged, dim_customers_df),
    }


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_core_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(_core_tables(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_relationships(_core_tables(spark, data_dir))


def check_order_item_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_order_item_grain(fct_order_items(spark, data_dir))


def core_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.core_test_suite(checks.tested_columns(_core_tables(spark, data_dir)))


# Raw profiling -----------------------------------------------------------------

def profile_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_raw_layer(read_raw_tables(spark, data_dir))


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_row_counts(read_raw_tables(spark, data_dir))


def profile_order_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_order_nulls(_raw(spark, data_dir, "raw_orders"))


def profile_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_order_status(_raw(spark, data_dir, "raw_orders"))


def profile_product_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_product_nulls(_raw(spark, data_dir, "raw_products"))


def profile_review_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_review_nulls(_raw(spark, data_dir, "raw_order_reviews"))


def profile_geo_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_geo_duplication(_raw(spark, data_dir, "raw_geolocation"))


def profile_geo_top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_geo_top_zips(_raw(spark, data_dir, "raw_geolocation"))


def profile_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_duplicate_reviews(_raw(spark, data_dir, "raw_order_reviews"))


def profile_customer_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_customer_grain(_raw(spark, data_dir, "raw_customers"))


def profile_lines_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_lines_per_order(_raw(spark, data_dir, "raw_order_items"))


def profile_multi_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_multi_payments(_raw(spark, data_dir, "raw_order_payments"))


def profile_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_payment_types(_raw(spark, data_dir, "raw_order_payments"))


def profile_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_installments(_raw(spark, data_dir, "raw_order_payments"))


def profile_geo_out_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_geo_out_of_bounds(_raw(spark, data_dir, "raw_geolocation"))


def profile_untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_untranslated_categories(
        _raw(spark, data_dir, "raw_products"), _raw(spark, data_dir, "raw_category_translation")
    )


def profile_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_orphan_items(
        _raw(spark, data_dir, "raw_order_items"), _raw(spark, data_dir, "raw_orders")
    )


def profile_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_timestamp_parse(_raw(spark, data_dir, "raw_orders"))


def profile_numeric_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_numeric_parse(_raw(spark, data_dir, "raw_order_items"))


# Reconciliation -----------------------------------------------------------------

def recon_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recon_renames(spark, _staged(spark, data_dir))


def recon_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return reconcile.recon_cast_loss(raw, staging.build_staging(raw))


def recon_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return reconcile.recon_null_share(raw, staging.build_staging(raw))


def recon_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return reconcile.recon_row_counts(raw, staging.build_staging(raw))


def recon_bi_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    fct = core.build_fct_orders(staged)
    return reconcile.recon_bi_fanout(bi.bi_orders(fct, staged["stg_customers"]), fct)


def recon_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = fct_orders(spark, data_dir)
    return reconcile.recon_delivery_totals(bi.bi_delivery_satisfaction(fct), fct)


def recon_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    fct = core.build_fct_orders(staged)
    return reconcile.recon_state_totals(
        bi.bi_reviews_by_state(fct, staged["stg_customers"]), fct
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    staged = staging.build_staging(raw)
    fct = materialize(core.build_fct_orders(staged))  # five of the checks read it
    customers = staged["stg_customers"]
    return reconcile.reconcile_layers(
        spark,
        raw,
        staged,
        fct,
        bi.bi_orders(fct, customers),
        bi.bi_delivery_satisfaction(fct),
        bi.bi_reviews_by_state(fct, customers),
    )


# Analytics ----------------------------------------------------------------------

def monthly_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_revenue_by_state(bi_orders(spark, data_dir))


def late_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_rate_by_state(bi_orders(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return analytics.seller_scorecard(
        core.fct_order_items(staged["stg_order_items"]),
        core.build_fct_orders(staged),
        staged["stg_sellers"],
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_revenue(
        fct_order_items(spark, data_dir), materialize(dim_products(spark, data_dir))
    )


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repurchase_rate(fct_orders(spark, data_dir))


def buyer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.buyer_lifetime(fct_orders(spark, data_dir))


def delivery_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delivery_days_by_state(_order_view(spark, data_dir))


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    geo = materialize(staged["stg_geolocation"])
    return analytics.seller_customer_distance(
        core.fct_order_items(staged["stg_order_items"]),
        core.build_fct_orders(staged),
        core.dim_customers(staged["stg_customers"], geo),
        materialize(core.dim_sellers(staged["stg_sellers"], geo)),
    )


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_review_scores(
        fct_order_items(spark, data_dir), dim_products(spark, data_dir), order_reviews_rollup(spark, data_dir)
    )


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_response_time(
        stg_order_reviews(spark, data_dir), stg_orders(spark, data_dir), stg_customers(spark, data_dir)
    )


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_retention_cohorts(core.build_fct_orders(_staged(spark, data_dir)))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.complaint_words(stg_order_reviews(spark, data_dir))


def shipping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.shipping_routes(
        fct_order_items(spark, data_dir), _order_view(spark, data_dir), stg_sellers(spark, data_dir)
    )


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_rfm_scores(buyer_lifetime(spark, data_dir))


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.order_backlog(stg_orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.products_bought_together(fct_order_items(spark, data_dir))


def unify_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.unify_city_names(
        stg_customers(spark, data_dir), stg_sellers(spark, data_dir), stg_geo_points(spark, data_dir)
    )


def quarantine_core_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facts without the rows that break their tests; returns those rows."""
    return quarantine.quarantine_core_rows(spark, _core_tables(spark, data_dir))


def seller_handover_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return analytics.seller_handover_delays(
        core.fct_order_items(staged["stg_order_items"]), core.build_fct_orders(staged)
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_mix_by_month(
        stg_order_payments(spark, data_dir), stg_orders(spark, data_dir)
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_score_by_delay(fct_orders(spark, data_dir))


def payment_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_value_mismatch(fct_orders(spark, data_dir))


# Approximate metrics --------------------------------------------------------------

def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_state(stg_customers(spark, data_dir))


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_delivery_days_quantiles(_order_view(spark, data_dir))


def approx_heavy_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_zips(_raw(spark, data_dir, "raw_geolocation"))


# Warehouse builds -------------------------------------------------------------------

def build_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views over the raw Parquet tables of ``data_dir``."""
    return warehouse.build_staging_layer(spark, warehouse.parquet_sources(data_dir))


def build_core_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core tables of the session catalog from the raw tables of ``data_dir``."""
    return warehouse.build_core_layer(spark, _staged(spark, data_dir))


def build_bi_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the core tables of ``data_dir``, then publish the BI views over them."""
    build_core_layer(spark, data_dir)
    return warehouse.build_bi_layer(spark)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build from the raw tables of ``data_dir`` to BI, then the core data tests."""
    return warehouse.build_warehouse(spark, warehouse.parquet_sources(data_dir))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw column names from the header each raw table's source file carries."""
    headers = csv_files.raw_table_headers(read_raw_tables(spark, data_dir))
    return csv_files.normalize_column_names(csv_files.headers_frame(spark, headers))


# Learned models ----------------------------------------------------------------------

def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mean review score of every reviewed order, from delivery and value features."""
    return models.review_score_model(fct_orders(spark, data_dir))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted lateness of every order with a verdict, from purchase-time facts."""
    return models.late_delivery_model(_order_view(spark, data_dir))
