"""Profiles of raw text, each against counts worked out by hand from a few made-up rows."""

from __future__ import annotations

import pytest

from martspark.plans import profile
from tests.rawdata import raw_tables

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00", None, "2018-01-05 00:00:00", None),
    ("o2", "c2", "delivered ", "2018-01-01T10:00:00", None, None, None, None),
    ("o3", "c3", "shipped", "n/a", "", "2018-01-03 00:00:00", None, None),
    ("o4", "c4", "delivered", None, None, None, None, None),
    ("o5", "c5", "canceled", "2017-02-30 10:00:00", None, None, None, None),
]
CUSTOMERS = [("c1", "u1", "1", "a", "AQ"), ("c2", "u1", "1", "a", "AQ"), ("c2", "u2", "1", "a", "AQ")]
ITEMS = [
    ("o1", "1", "p1", "s1", None, "10.00", "1.00"), ("o1", "2", "p1", "s1", None, None, "n/a"),
    ("o9", "1", "p1", "s1", None, "3.5", "12,50"), (None, "1", "p1", "s1", None, "7", ""),
]
PAYMENTS = [
    ("o1", "1", "voucher", "2", "1"), ("o1", "2", "voucher", "10", "1"), ("o2", "1", "credit_card", "2", "1"),
    ("o3", "1", "boleto", "x", "1"), ("o3", "2", "boleto", "2.0", "1"), ("o3", "3", "boleto", "2", "1"),
]
REVIEWS = [
    ("r1", "o1", "1", None, "text", None, None), ("r1", "o2", "1", "t", "", None, None), ("r2", "o3", "1", None, None, None, None),
]
PRODUCTS = [
    ("p1", "cat", *"123", "0", *"567"), ("p2", "cat ", *"123", None, *"567"), ("p3", None, *"123", None, *"567"),
    ("p4", "dog", *"1234567"),
]
GEO = [
    ("1", "-34.0", "-74.0", "a", "AQ"), ("1", "5.0", "-34.0", "a", "AQ"), ("01", "5.1", "-40", "a", "AQ"),
    ("2", "x", "-33.9", "a", "AQ"), ("2", "x", "-40", "a", "AQ"), (None, None, None, "a", "AQ"),
]
TRANSLATION = [("cat", "cat"), ("bird", "bird")]

EXPECTED = {
    "order_nulls": [(5, 3, 4, 4)],
    "order_status": [("delivered", 2), ("canceled", 1), ("delivered ", 1), ("shipped", 1)],
    "product_nulls": [(4, 1, 2)],
    "review_nulls": [(3, 2, 1)],
    "geo_duplication": [(6, 3, 2.0)],
    "geo_top_zips": [("1", 2), ("2", 2), ("01", 1), (None, 1)],
    "duplicate_reviews": [("r1", 2)],
    "customer_grain": [(3, 2, 2)],
    "lines_per_order": [("o1", 2), ("o9", 1), (None, 1)],
    "multi_payments": [("o3", 3), ("o1", 2)],
    "payment_types": [("boleto", 3), ("voucher", 2), ("credit_card", 1)],
    "installments": [("2", 3), ("2.0", 1), ("10", 1), ("x", 1)],
    "geo_out_of_bounds": [(2,)],
    "untranslated_categories": [("cat ",), ("dog",)],
    "orphan_items": [(2,)],
    "timestamp_parse": [(5, 4, 2)],
    "numeric_parse": [(4, 3, 1)],
}
TABLES = {
    "order_nulls": ["orders"], "order_status": ["orders"], "product_nulls": ["products"], "review_nulls": ["order_reviews"],
    "geo_duplication": ["geolocation"], "geo_top_zips": ["geolocation"], "duplicate_reviews": ["order_reviews"],
    "customer_grain": ["customers"], "lines_per_order": ["order_items"], "multi_payments": ["order_payments"],
    "payment_types": ["order_payments"], "installments": ["order_payments"], "geo_out_of_bounds": ["geolocation"],
    "untranslated_categories": ["products", "category_translation"], "orphan_items": ["order_items", "orders"],
    "timestamp_parse": ["orders"], "numeric_parse": ["order_items"],
}


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(
        spark, orders=ORDERS, customers=CUSTOMERS, order_items=ITEMS, order_payments=PAYMENTS, order_reviews=REVIEWS,
        products=PRODUCTS, geolocation=GEO, category_translation=TRANSLATION,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_profile(raw, name):
    found = getattr(profile, f"profile_{name}")(*(raw[f"raw_{table}"] for table in TABLES[name]))
    rows = [tuple(row) for row in found.collect()]
    assert (sorted(rows) if name == "untranslated_categories" else rows) == EXPECTED[name]


def test_row_counts(raw):
    assert [tuple(row) for row in profile.profile_row_counts(raw).collect()] == [
        ("raw_geolocation", 6), ("raw_order_payments", 6), ("raw_orders", 5), ("raw_order_items", 4), ("raw_products", 4),
        ("raw_customers", 3), ("raw_order_reviews", 3), ("raw_category_translation", 2), ("raw_sellers", 0),
    ]
