"""What buyers experience: coming back, complaining, and waiting for their orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martspark.functions.dates import calendar_days, month_start
from martspark.operators.lookup import lookup_join, materialize

#: A letter with all letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"
BAD_SCORES = (1, 2)
#: Buyers are scored from 1 to this.
BEST_SCORE = 5
#: Distinct values of a measure are put in order within ranges of this width.
RANGE = 1000


def _months(time: str) -> Column:
    """Calendar months since year 0."""
    return F.year(time) * 12 + F.month(time)


def buyer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month, how many buy in each later month.

    One row for each ``cohort_month`` and number of calendar months since, if
    someone of the cohort bought then.  Orders of any status count; those
    without a person or purchase time are left out.  Every person has one row
    per month before cohorts are formed, so repeated orders change nothing.
    """
    months = (
        orders.where("customer_unique_id is not null and order_purchase_timestamp is not null")
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month")).distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", (_months("month") - _months("cohort_month")).cast("int").alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    # Everyone buys in their first month, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_buyers", size).select(
        "cohort_month", "months_since_first", "cohort_buyers", "active_buyers",
        (F.col("active_buyers") / F.col("cohort_buyers")).alias("retention"),
    )


def complaint_words(reviews: DataFrame) -> DataFrame:
    """How often each word of the review comments comes with a score of 1 or 2.

    ``lift`` compares the word's share of bad reviews with that of all reviews
    that have a word and a score from 1 to 5; above 1, the word is typical of
    complaints.  A review counts once, however many orders it covers.
    """
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    found = (
        reviews.where(F.col("review_score").between(1, 5))
        .select(
            "review_id", F.col("review_score").isin(*BAD_SCORES).cast("long").alias("bad"),
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        )
        .where(F.size("words") > 0)
    )
    whole = found.groupBy("review_id").agg(F.max("bad").alias("bad")).agg(F.avg("bad").alias("bad_share_of_all"))
    words = found.select("review_id", "bad", F.explode(F.array_distinct(F.transform("words", F.lower))).alias("word"))
    counted = (
        words.groupBy("word", "review_id").agg(F.max("bad").alias("bad"))
        .groupBy("word").agg(F.count("review_id").alias("reviews"), F.sum("bad").alias("bad_reviews"))
    )
    share = F.col("bad_reviews") / F.col("reviews")
    return counted.crossJoin(F.broadcast(whole)).select(  # one row
        "word", "reviews", "bad_reviews", share.alias("bad_share"), F.try_divide(share, "bad_share_of_all").alias("lift")
    )


def shipping_routes(lines: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Handling and transit time, lateness and freight from each seller state to each buyer state.

    ``orders`` has the buyer's ``customer_state``.  An order with sellers in
    several states counts once on each of its routes.  Unknown sellers and
    buyers have the state NULL.  Days are calendar days.  Lines are summed up
    per order and seller state before they meet the orders.
    """
    located = lookup_join(lines.where("order_id is not null"), sellers.select("seller_id", "seller_state"), "seller_id")
    sent = located.groupBy("order_id", "seller_state").agg(F.sum("freight_value").alias("freight"))
    carrier = "order_delivered_carrier_date"
    known = orders.select(
        "order_id", "customer_state", "is_late_delivery",
        calendar_days("order_approved_at", carrier).alias("handling"),
        calendar_days(carrier, "order_delivered_customer_date").alias("transit"),
    ).distinct()
    return sent.join(known, "order_id").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("handling").alias("avg_handling_days"),
        F.avg("transit").alias("avg_transit_days"), F.avg("is_late_delivery").alias("late_share"),
        F.sum("freight").cast("decimal(38,2)").alias("freight"),
    )


def _score_limits(measures: DataFrame) -> DataFrame:
    """For each measure (columns measure and value) the values above which the next score begins.

    A value's score rises with the share of persons below it.  Persons are
    counted per distinct value, and values per range, so that no task has to
    put all persons in order.
    """
    counted = measures.groupBy("measure", F.floor(F.col("value") / RANGE).alias("range"), "value").agg(
        F.count(F.lit(1)).alias("persons")
    )
    counted = materialize(counted)
    ranges = counted.groupBy("measure", "range").agg(F.sum("persons").alias("held"))
    up_to = Window.partitionBy("measure").orderBy("range")
    before = ranges.select(
        "measure", "range", (F.sum("held").over(up_to) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy("measure")).alias("all"),
    )
    within = F.sum("persons").over(Window.partitionBy("measure", "range").orderBy("value"))
    reached = counted.join(before, ["measure", "range"]).withColumn("reached", F.col("before") + within)
    limits = [
        F.min(F.when(F.col("reached") * BEST_SCORE >= F.col("all") * score, F.col("value")))
        for score in range(1, BEST_SCORE)
    ]
    return reached.groupBy("measure").agg(F.array(*limits).alias("limits"))


def buyer_rfm_scores(lifetimes: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by how recently, how often and for how much they bought.

    ``lifetimes`` has one row for each person; those without a last purchase are
    left out.  A score is 1 and the fifths of all persons who are strictly worse, so
    equal buyers get equal scores.
    """
    known = materialize(lifetimes.where("last_purchase is not null"))
    latest = F.broadcast(known.agg(F.max("last_purchase").alias("latest")))  # one row
    buyers = known.crossJoin(latest).withColumn("recency_days", calendar_days("last_purchase", "latest"))
    measures = {"recency": -F.col("recency_days"), "frequency": F.col("orders"), "value": F.col("total_value")}
    measures = {name: value.cast("decimal(38,2)") for name, value in measures.items()}
    each = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()))
    limits = _score_limits(buyers.select(F.inline(each)))
    limits = limits.groupBy().pivot("measure", list(measures)).agg(F.first("limits"))  # one row

    def score(name: str) -> Column:
        value = measures[name]
        return (1 + F.size(F.filter(F.col(name), lambda limit: limit < value))).alias(f"{name}_score")

    return buyers.crossJoin(F.broadcast(limits)).select(
        "customer_unique_id", "recency_days", "orders", "total_value", *(score(name) for name in measures)
    )
