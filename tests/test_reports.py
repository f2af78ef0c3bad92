"""Marketplace reports as jobs over a folder of raw tables, on a few made-up rows worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from martspark import jobs
from tests.rawdata import raw_tables

ORDERS = [
    # Handed over half a day late, delivered a day late: four calendar days.
    ("o1", "c1", "delivered", "2018-01-01 23:59:00", None, "2018-01-03 12:00:00", "2018-01-05 00:01:00", "2018-01-04 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-31 10:00:00", None, "2018-02-02 00:00:00", "2018-02-02 10:00:00", "2018-02-05 00:00:00"),
    ("o3", "c3", "canceled", "2018-02-01 10:00:00", None, None, None, "2018-02-20 00:00:00"),
]
ROWS = {
    "orders": ORDERS + ORDERS[:1],
    "customers": [("c1", "u1", "1", "x", "AQ"), ("c2", "u1", "1", "x", "AQ"), ("c3", "u2", "9", "x", "BA")],
    "order_items": [
        ("o1", "1", "p1", "s1", "2018-01-03 00:00:00", "10.00", "2.00"), ("o1", "2", "p1", "s1", "2018-01-04 00:00:00", "5.00", "1.00"),
        ("o2", "1", "p2", "s2", "2018-02-02 00:00:00", "20.00", "0.00"), ("o3", "1", "p1", "s1", None, "7.00", "1.00"),
    ],
    "order_payments": [
        ("o1", "1", "credit_card", "1", "18.00"), ("o2", "1", "voucher", "1", "5.00"), ("o2", "2", "boleto", "1", "14.00"),
    ],
    "order_reviews": [
        ("r1", "o1", "1", None, None, None, None), ("r2", "o1", "4", None, None, None, None), ("r3", "o2", "5", None, None, None, None),
    ],
    "products": [("p1", "cat", *"1234567"), ("p2", None, *"1234567")],
    "sellers": [("s1", "1", "x", "AQ"), ("s2", "2", "x", "AQ")],
    "geolocation": [("1", "0", "-40", "x", "AQ"), ("2", "0", "-41", "x", "AQ")],
    "category_translation": [("cat", "kitten")],
}
JANUARY = datetime(2018, 1, 1)
#: A degree on the equator, in km.
DEGREE = 111.195

EXPECTED = {
    "monthly_revenue_by_state": [(JANUARY, "AQ", 2, Decimal("38.00"))],
    "late_rate_by_state": [("AQ", 2, 1, 0.5)],
    "seller_scorecard": [
        ("s1", "AQ", 2, 3, Decimal("22.00"), Decimal("4.00"), 1.0, 2.5), ("s2", "AQ", 1, 1, Decimal("20.00"), Decimal("0.00"), 0.0, 5.0),
    ],
    "category_revenue": [("kitten", 3, 2, Decimal("22.00")), ("unknown", 1, 1, Decimal("20.00"))],
    "repurchase_rate": [(2, 1, 0.5)],
    "buyer_lifetime": [
        ("u1", 2, datetime(2018, 1, 1, 23, 59), datetime(2018, 1, 31, 10), Decimal("38.00")),
        ("u2", 1, datetime(2018, 2, 1, 10), datetime(2018, 2, 1, 10), Decimal("8.00")),
    ],
    "delivery_days_by_state": [("AQ", 2, 3.0, 4)],
    # The third buyer's zip has no point.
    "seller_customer_distance": [
        ("o1", "1", "s1", 0.0, 4), ("o1", "2", "s1", 0.0, 4), ("o2", "1", "s2", DEGREE, 2), ("o3", "1", "s1", None, None),
    ],
    "seller_handover_delays": [("s1", 2, 1, 0.5, 0.0), ("s2", 1, 0, 0.0, 0.0)],
    "payment_mix_by_month": [
        (JANUARY, "boleto", 1, Decimal("14.00")), (JANUARY, "credit_card", 1, Decimal("18.00")), (JANUARY, "voucher", 1, Decimal("5.00")),
    ],
    "review_score_by_delay": [(-3, 1, 5.0), (1, 1, 2.5)],
    "payment_value_mismatch": [
        ("o2", Decimal("20.00"), Decimal("19.00"), Decimal("-1.00")), ("o3", Decimal("8.00"), Decimal("0.00"), Decimal("-8.00")),
    ],
    "dim_sellers": [("s1", "x", "AQ", 1, 0.0, -40.0), ("s2", "x", "AQ", 2, 0.0, -41.0)],
    "dim_products": [("p1", "cat", "kitten", 1, 2, 3, 4, 5, 6, 7), ("p2", None, "unknown", 1, 2, 3, 4, 5, 6, 7)],
    "order_items_rollup": [
        ("o1", Decimal("15.00"), Decimal("3.00"), Decimal("18.00"), 2), ("o2", Decimal("20.00"), Decimal("0.00"), Decimal("20.00"), 1),
        ("o3", Decimal("7.00"), Decimal("1.00"), Decimal("8.00"), 1),
    ],
    "order_payments_rollup": [("o1", Decimal("18.00"), 1), ("o2", Decimal("19.00"), 2)],
    "order_reviews_rollup": [("o1", 2.5), ("o2", 5.0)],
    "order_delivery_days": [("o1", 4), ("o1", 4), ("o2", 2), ("o3", None)],
    "order_late_flag": [("o1", 1), ("o1", 1), ("o2", 0), ("o3", None)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("raw")
    for name, table in raw_tables(spark, **ROWS).items():
        table.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    found = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)
    for row, wanted in zip(found, sorted(EXPECTED[name], key=str), strict=True):
        for value, right in zip(row, wanted, strict=True):
            assert value == (pytest.approx(right, rel=1e-5) if isinstance(right, float) else right)
