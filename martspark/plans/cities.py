"""One name for each city, whose spelling varies between buyers, sellers and zip points."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.operators.lookup import materialize


def plain_city(city: str | None) -> str | None:
    """The city up to the first ``/``, in lower case, without accents or surplus white space."""
    if city is None:
        return None
    letters = unicodedata.normalize("NFD", city.partition("/")[0].lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


def _spellings(places: DataFrame) -> DataFrame:
    """Distinct spellings (columns city and state, and counts) with the city they mean: plain and region."""

    @F.pandas_udf("string")  # Spark has no function that takes accents off
    def plain(cities: pd.Series) -> pd.Series:
        return cities.map(plain_city)

    return places.withColumns({"plain": plain("city"), "region": F.lower("state")})


def unify_city_names(stg_customers: DataFrame, stg_sellers: DataFrame, stg_geo_points: DataFrame) -> DataFrame:
    """The common name of every city and state that buyers and sellers write, and how many do.

    Spellings that differ in case, accents, white space or what follows a ``/``
    mean one city, if the state is the same.  It takes the spelling that most zip
    points have, of equally frequent ones the lowest, and its plain form where
    no point belongs to it.  Rows are counted per spelling first, so only
    distinct spellings are compared, however many rows a large city has.
    """
    people = [
        table.select(
            F.col(f"{kind}_city").alias("city"), F.col(f"{kind}_state").alias("state"),
            F.lit(int(kind == "customer")).cast("long").alias("customers"),
            F.lit(int(kind == "seller")).cast("long").alias("sellers"),
        )
        for kind, table in (("customer", stg_customers), ("seller", stg_sellers))
    ]
    written = people[0].unionByName(people[1]).groupBy("city", "state").agg(
        F.sum("customers").alias("customers"), F.sum("sellers").alias("sellers")
    )
    points = stg_geo_points.where("city is not null").groupBy("city", "state").agg(F.count(F.lit(1)).alias("points"))
    names = (
        _spellings(points).groupBy("plain", "region", "city").agg(F.sum("points").alias("points"))
        .groupBy(F.col("plain").alias("of_plain"), F.col("region").alias("of_region"))
        .agg(F.min(F.struct(-F.col("points"), F.col("city").alias("name"))).alias("most"))
    )
    same = F.col("plain").eqNullSafe(F.col("of_plain")) & F.col("region").eqNullSafe(F.col("of_region"))
    return materialize(_spellings(written)).join(names, same, "left").select(
        "city", "state", F.coalesce("most.name", "plain").alias("city_name"), "customers", "sellers"
    )
