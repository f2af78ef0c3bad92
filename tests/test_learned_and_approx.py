"""Learned models by held-out accuracy; approximate metrics against exact answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from martspark import jobs
from martspark.plans import models


def test_review_model_beats_the_mean_on_held_out_orders(spark, data_root):
    predictions = jobs.review_score_model(spark, f"{data_root}/sf0.01")
    quality = models.review_model_quality(predictions).first()
    assert quality.rmse < quality.baseline_rmse * 0.95
    assert predictions.where(F.col("split") == "test").count() > 0


def test_late_model_learns_a_planted_signal(spark):
    # Made-up orders for the test: orders bought in November with a short
    # promised window are late, others are not.
    rows = []
    for i in range(3000):
        month = 11 if i % 3 == 0 else 1 + i % 10
        promised = 5 if i % 3 == 0 else 25
        bought = dt.datetime(2018, month, 1 + i % 27, 10, 0, 0)
        rows.append((
            f"o{i}", bought, bought + dt.timedelta(days=promised),
            1 if month == 11 else 0, 100.0 + i % 50, 10.0, 1, "AQ" if i % 2 else "CZ",
        ))
    orders = spark.createDataFrame(
        rows,
        "order_id string, order_purchase_timestamp timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, is_late_delivery int, order_value double, "
        "freight_value double, total_items_quantity bigint, customer_state string",
    )
    predictions = models.late_delivery_model(orders)
    assert models.late_model_quality(predictions).first().auc > 0.95


def test_distinct_buyer_estimates_within_five_percent(spark, data_root):
    sample = f"{data_root}/sf0.1"
    approx = {r.customer_state: r.buyers for r in jobs.approx_distinct_buyers_by_state(spark, sample).collect()}
    exact = {
        r.customer_state: r.n
        for r in jobs.stg_customers(spark, sample)
        .groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


def test_delivery_quantiles_are_actual_values_near_the_rank(spark, data_root):
    sample = f"{data_root}/sf0.01"
    out = {r.customer_state: r for r in jobs.approx_delivery_days_quantiles(spark, sample).collect()}
    view = jobs._order_view(spark, sample).where(F.col("delivery_days").isNotNull()).dropDuplicates(["order_id"])
    values: dict = {}
    for r in view.select("customer_state", "delivery_days").collect():
        values.setdefault(r.customer_state, []).append(r.delivery_days)
    for state, days in values.items():
        days.sort()
        row = out[state]
        assert row.delivered_orders == len(days)
        for q, got in ((0.5, row.p50_days), (0.9, row.p90_days)):
            assert got in days
            target = math.ceil(q * len(days))
            ranks = [i + 1 for i, d in enumerate(days) if d == got]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(days))


def test_heavy_zips_hold_their_share(spark, data_root):
    sample = f"{data_root}/sf0.01"
    got = {r.geolocation_zip_code_prefix: r.points for r in jobs.approx_heavy_zips(spark, sample).collect()}
    raw = spark.read.parquet(f"{sample}/raw_geolocation.parquet")
    total = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("geolocation_zip_code_prefix").count().collect()}
    assert {z for z, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[z] >= 0.005 * total and abs(n - exact[z]) <= 0.005 * total for z, n in got.items())
