"""Backlog, baskets, buyer scores, city names and quarantined rows, on a few made-up rows and by brute force."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from martspark.plans import buyers, cities, operations, quarantine, staging, warehouse
from tests.rawdata import raw_tables


def order(number: str, bought: str, delivered: str | None = None, due: str | None = None, buyer: str = "c1") -> tuple:
    day = [f"{d} 12:00:00" if d else None for d in (bought, delivered, due)]
    return (number, buyer, "delivered", day[0], None, None, day[1], day[2])


def test_backlog_has_every_day(spark):
    orders = [
        order("o1", "2018-01-01", "2018-01-05", "2018-01-03"), order("o1", "2018-01-01", "2018-01-05", "2018-01-03"),
        order("o2", "2018-01-02", "2018-01-02", "2018-01-01"), order("o3", "2018-01-04", "2018-01-05", "2018-01-01"),
        order("o4", "2018-01-01", "2018-01-03"), order("o5", "2018-01-01"), order("o6", "2018-01-09", "2018-01-08"),
    ]
    staged = staging.build_staging(raw_tables(spark, orders=orders))
    found = operations.order_backlog(staged["stg_orders"]).orderBy("day").collect()
    assert [(row.day.day, *tuple(row)[1:]) for row in found] == [
        (1, 2, 0, 2, 0), (2, 1, 1, 2, 0), (3, 0, 1, 1, 1), (4, 1, 0, 2, 2), (5, 0, 2, 0, 0),
    ]
    assert operations.order_backlog(staged["stg_orders"].limit(0)).count() == 0


def test_baskets_are_sets(spark):
    lines = [("o1", "b"), ("o1", "a"), ("o1", "a"), ("o2", "a"), ("o2", "b"), ("o2", "C"), ("o3", "a"), ("o4", "d"), (None, "a"), (None, "d")]
    found = operations.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"))
    assert sorted(tuple(row) for row in found.collect()) == [
        ("C", "a", 1, 1, 3, 4 / 3), ("C", "b", 1, 1, 2, 2.0), ("a", "b", 2, 3, 2, 8 / 6),
    ]


def test_buyer_scores_equal_direct_counts(spark):
    draw = random.Random(5)
    people = [
        (f"p{n}", draw.choice([1, 1, 1, 2, 3]), datetime(2018, draw.randint(1, 3), draw.randint(1, 28), draw.randint(0, 23)),
         Decimal(draw.choice([0, 999, 100000, 100001, draw.randint(1, 900000)])) / 100)
        for n in range(83)
    ]
    schema = "customer_unique_id string, orders long, last_purchase timestamp_ntz, total_value decimal(38,2)"
    frame = spark.createDataFrame([*people, ("none", 1, None, Decimal(1))], schema)
    latest = max(p[2] for p in people).date()
    measures = {p[0]: (-(latest - p[2].date()).days, p[1], p[3]) for p in people}
    expected = {
        who: tuple(1 + 5 * sum(other[at] < mine[at] for other in measures.values()) // len(people) for at in range(3))
        for who, mine in measures.items()
    }
    found = buyers.buyer_rfm_scores(frame).collect()
    assert {r.customer_unique_id: (r.recency_score, r.frequency_score, r.value_score) for r in found} == expected
    assert {r.customer_unique_id: -r.recency_days for r in found} == {who: mine[0] for who, mine in measures.items()}


def test_a_city_has_one_name(spark):
    customers = [(f"c{n}", "p", "1", city, state) for n, (city, state) in enumerate([
        ("São Paulo", "SP"), ("SAO  PAULO", "sp"), ("SAO  PAULO", "sp"), ("Sa\u0303o Paulo", "RJ"), ("Água", "SP")])]
    sellers = [("s1", "1", "sao paulo / SP", "SP"), ("s2", "1", "São Paulo", "SP")]
    points = [("1", "-23.5", "-46.6", city, state) for city, state in [
        ("sao paulo", "SP"), ("sao paulo", "sp"), ("São Paulo", "SP"), ("São Paulo", "SP"), ("Sao Paulo", "SP")]]
    staged = staging.build_staging(raw_tables(spark, customers=customers, sellers=sellers, geolocation=points))
    found = cities.unify_city_names(staged["stg_customers"], staged["stg_sellers"], staged["stg_geo_points"]).collect()
    # Two spellings have two points each, and capitals come first.
    assert sorted(tuple(row) for row in found) == sorted([
        ("São Paulo", "SP", "São Paulo", 1, 1), ("SAO  PAULO", "sp", "São Paulo", 2, 0),
        ("sao paulo / SP", "SP", "São Paulo", 0, 1), ("Sa\u0303o Paulo", "RJ", "sao paulo", 1, 0), ("Água", "SP", "agua", 1, 0),
    ])


def test_kept_facts_pass_their_tests(spark):
    orders = [order("o1", "2018-01-01"), order("o1", "2018-01-01"), order("o2", "2018-01-01", buyer="cX"), order("o3", "2018-01-01")]
    lines = [
        (number, item, product, seller, None, "1.00", "1.00") for number, item, product, seller in [
            ("o1", "1", "p", "s"), ("o1", "1", "p", "s"), ("o1", "2", "pX", "sX"), ("o1", "3", "p", "sX"), ("o2", "1", "p", "s"),
            (None, "1", "p", "s"), (None, "1", "p", "s"), ("o3", "1", "pX", "s"), ("o3", "1", "p", "s")]
    ]
    raw = raw_tables(
        spark, orders=orders, order_items=lines, customers=[("c1", "p", "1", "x", "SP")],
        products=[("p", *[None] * 8)], sellers=[("s", "1", "x", "SP")],
    )
    core = warehouse.core_models(staging.build_staging(raw))
    found = quarantine.quarantine_core_rows(spark, core, "clean_test").collect()
    assert sorted((r.table_name, r.order_id or "", r.order_item_id or "", r.reason) for r in found) == [
        ("fct_order_items", "", "1", "missing_order"), ("fct_order_items", "", "1", "missing_order"),
        ("fct_order_items", "o1", "1", "repeated"), ("fct_order_items", "o1", "2", "unknown_product"),
        ("fct_order_items", "o1", "3", "unknown_seller"), ("fct_order_items", "o2", "1", "unknown_order"),
        ("fct_order_items", "o3", "1", "unknown_product"),
        ("fct_orders", "o1", "", "repeated"), ("fct_orders", "o2", "", "unknown_customer"),
    ]
    assert spark.table("clean_test.fct_orders").count() == 2 and spark.table("clean_test.fct_order_items").count() == 2
    results = spark.table("clean_test.core_test_results").collect()
    assert len(results) == 19 and all(row.passed for row in results)
