"""Retention, complaints and routes, and two review reports, on a few made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from martspark.operators.consolidate import consolidate
from martspark.plans import  buyers, staging
from martspark.sources import catalog
from tests.rawdata import raw_tables


def order(number: str, buyer: str, bought: str, approved=None, carrier=None, delivered=None, due=None) -> tuple:
    return (number, buyer, "delivered", bought, approved, carrier, delivered, due)


def test_complaint_words_keep_accents_apart(spark):
    composed, decomposed = "n\u00e3o", "na\u0303o"
    reviews = [
        ("r1", "o1", "1", "Ruim!", f"{composed} ruim 5x", None, None), ("r1", "o2", "1", "Ruim!", f"{composed} ruim 5x", None, None),
        ("r2", "o3", "5", None, f"{decomposed.upper()} chegou", None, None), ("r3", "o4", "4", "chegou", None, None, None),
        ("r4", "o5", "1", None, "123 ?", None, None), ("r5", "o6", "0", None, "ruim", None, None), ("r6", "o7", "2", None, "x", None, None),
    ]
    staged = staging.build_staging(raw_tables(spark, order_reviews=reviews))
    found = {row.word: tuple(row)[1:] for row in buyers.complaint_words(staged["stg_order_reviews"]).collect()}
    assert found == {
        "ruim": (1, 1, 1.0, 2.0), composed: (1, 1, 1.0, 2.0), "x": (2, 2, 1.0, 2.0), decomposed: (1, 0, 0.0, 0.0),
        "chegou": (2, 0, 0.0, 0.0),
    }
    good = buyers.complaint_words(staged["stg_order_reviews"].where("review_score = 4")).collect()
    assert [tuple(row) for row in good] == [("chegou", 1, 0, 0.0, None)]


def test_most_frequent_values_are_chosen_apart(spark):
    points = [
        (1, 1.0, "b", "X"), (1, 2.0, "b", "Y"), (1, 3.0, "a", "Y"), (1, None, "a", "Y"), (1, 4.0, None, "X"), (1, 5.0, None, None),
        (None, 7.0, None, None), (None, 9.0, "z", None),
    ]
    found = consolidate(spark.createDataFrame(points, "zip long, lat double, city string, state string"), "zip", ["lat"], ["city", "state"])
    assert {tuple(row) for row in found.collect()} == {(1, 3.0, "a", "Y"), (None, 8.0, "z", None)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "HashAggregate" in plan


def test_replaced_tables_are_removed_on_call_only(spark):
    def store(rows):
        catalog.replace_tables(spark, "versions_test", {"numbers": catalog.StoredTable(rows)})
        return spark.table("versions_test.numbers")

    catalog.remove_replaced_versions(spark)
    old = store(spark.range(3))
    new = store(spark.range(5))
    assert old.count() == 3  # a reader of the old version goes on
    files = new.select(F.input_file_name()).first()[0]
    assert spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") in files
    assert catalog.remove_replaced_versions(spark) == 1
    assert spark.table("versions_test.numbers").count() == 5
