"""Marketplace analytics over the star schema.

Revenue, delivery and review metrics by month, state, seller, category and
buyer person.  Facts may repeat a whole order row when the raw feed
delivered it twice; every metric that counts orders first keeps one row per
``order_id`` so copies never weigh twice.  Measures are aggregated per key
with a map-side partial step before any join, and lookups that join to a
fact are broadcast only behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.dates import calendar_days, month_start
from martspark.functions.geo import haversine_km
from martspark.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from martspark.plans.bi import DELIVERED, exact_mean
from martspark.plans.core import SUM_TYPE


def one_row_per_order(df: DataFrame) -> DataFrame:
    """Keep one row per order: repeated order rows are identical copies in all columns."""
    return df.distinct()


def category_review_scores(items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean per-order review score per English category.

    An order counts once in each category of its lines, however many lines it
    has there.  Lines of unknown products form the NULL category; orders
    without a score and lines without an order are left out.
    """
    lines = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()
    names = products.select("product_id", "product_category_name_english")
    scored = reviews.where(F.col("avg_review_score").isNotNull()).select("order_id", "avg_review_score")
    return (
        lines.join(names, "product_id", "left")
        .select("order_id", "product_category_name_english").distinct()
        .join(scored, "order_id")
        .groupBy("product_category_name_english")
        .agg(F.count("*").alias("reviewed_orders"), F.avg("avg_review_score").alias("avg_review_score"))
    )


def review_response_time(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean hours from the creation of a review to its answer, by score and buyer state.

    A review of several orders counts once for each; the state is NULL where
    the order or its buyer is unknown.
    """
    answered = reviews.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    )
    seconds = F.expr("timestampdiff(SECOND, review_creation_date, review_answer_timestamp)")
    states = (
        orders.select("order_id", "customer_id").distinct()
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .select("order_id", "customer_state")
    )
    return (
        answered.select("order_id", "review_score", seconds.alias("seconds"))
        .join(states, "order_id", "left")
        .groupBy("review_score", "customer_state")
        .agg(F.count("*").alias("reviews"), (F.sum("seconds") / F.count("*") / 3600).alias("avg_response_hours"))
    )


def monthly_revenue_by_state(bi_orders_df: DataFrame) -> DataFrame:
    """Delivered revenue and order count per purchase month and buyer state."""
    delivered = one_row_per_order(
        bi_orders_df.where(F.col("order_status") == DELIVERED).select(
            "order_id", "purchase_month", "customer_state", "order_value"
        )
    )
    return delivered.groupBy("purchase_month", "customer_state").agg(
        F.count("order_id").alias("orders"),
        F.sum("order_value").cast(SUM_TYPE).alias("revenue"),
    )


def late_rate_by_state(bi_orders_df: DataFrame) -> DataFrame:
    """Share of orders with a lateness verdict that arrived late, per buyer state."""
    orders = one_row_per_order(bi_orders_df.select("order_id", "customer_state", "is_late_delivery"))
    per_state = orders.groupBy("customer_state").agg(
        F.count("is_late_delivery").alias("rated_orders"),
        F.count_if(F.col("is_late_delivery") == 1).alias("late_orders"),
    )
    return per_state.where(F.col("rated_orders") > 0).select(
        "customer_state",
        "rated_orders",
        "late_orders",
        (F.col("late_orders") / F.col("rated_orders")).alias("late_rate"),
    )


def seller_scorecard(
    fct_order_items_df: DataFrame,
    fct_orders_df: DataFrame,
    sellers: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per seller: orders, lines, sales, freight, late share and mean review.

    Lines count only when their order is in the fact.  Lines are first
    rolled up per (order, seller), so a seller with a large share of the
    lines reaches the order join as one row per order, and the final
    per-seller aggregation has a map-side partial step.
    """
    per_order_seller = (
        fct_order_items_df.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("sales"),
            F.sum("freight_value").alias("freight"),
        )
    )
    orders = one_row_per_order(
        fct_orders_df.select("order_id", "is_late_delivery", "avg_review_score")
    )
    scored = per_order_seller.join(orders, "order_id", "inner")
    per_seller = scored.groupBy("seller_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
        F.sum("freight").cast(SUM_TYPE).alias("freight"),
        F.try_divide(
            F.count_if(F.col("is_late_delivery") == 1).cast("double"),
            F.count("is_late_delivery").cast("double"),
        ).alias("late_share"),
        exact_mean("avg_review_score").alias("avg_review_score"),
    )
    states = broadcast_if_small(sellers.select("seller_id", "seller_state"), max_broadcast_rows)
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "orders",
        "lines",
        "sales",
        "freight",
        "late_share",
        "avg_review_score",
    )


def category_revenue(
    fct_order_items_df: DataFrame,
    dim_products_df: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Lines, distinct orders and sales per English category.

    Lines of products missing from the dimension form a NULL group.  The
    product lookup is broadcast after a size check, so the best-selling
    products never concentrate in one join task.
    """
    products = broadcast_if_small(
        dim_products_df.select("product_id", "product_category_name_english"), max_broadcast_rows
    )
    lines = fct_order_items_df.select("order_id", "product_id", "price").join(
        products, "product_id", "left"
    )
    return lines.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(SUM_TYPE).alias("sales"),
    )


def _orders_per_person(fct_orders_df: DataFrame) -> DataFrame:
    return one_row_per_order(
        fct_orders_df.where(F.col("customer_unique_id").isNotNull()).select(
            "order_id", "customer_unique_id", "order_purchase_timestamp", "order_value"
        )
    )


def repurchase_rate(fct_orders_df: DataFrame) -> DataFrame:
    """Share of buyer persons with two or more distinct orders."""
    per_person = (
        _orders_per_person(fct_orders_df)
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    counted = per_person.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    )
    return counted.select(
        "buyers",
        "repeat_buyers",
        F.try_divide(
            F.col("repeat_buyers").cast("double"), F.col("buyers").cast("double")
        ).alias("repurchase_rate"),
    )


def buyer_lifetime(fct_orders_df: DataFrame) -> DataFrame:
    """Per buyer person: distinct orders, first and last purchase, total order value."""
    return (
        _orders_per_person(fct_orders_df)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.sum("order_value").cast(SUM_TYPE).alias("total_value"),
        )
    )


def _delivered_orders_with_state(orders_with_state: DataFrame) -> DataFrame:
    return one_row_per_order(
        orders_with_state.where(F.col("delivery_days").isNotNull()).select(
            "order_id", "customer_state", "delivery_days"
        )
    )


def delivery_days_by_state(orders_with_state: DataFrame) -> DataFrame:
    """Delivered orders, mean and longest delivery days per buyer state.

    ``orders_with_state`` is the order fact carrying ``customer_state``
    (NULL for orders whose buyer is unknown).
    """
    return (
        _delivered_orders_with_state(orders_with_state)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            exact_mean("delivery_days").alias("avg_delivery_days"),
            F.max("delivery_days").alias("max_delivery_days"),
        )
    )


def seller_customer_distance(
    fct_order_items_df: DataFrame,
    fct_orders_df: DataFrame,
    dim_customers_df: DataFrame,
    dim_sellers_df: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Great-circle km from seller to buyer for each line of a known order.

    Lines join the order (one row per order id) for its buyer and delivery
    days, then the buyer's and the seller's coordinates.  The seller lookup
    is broadcast after a size check, so hot sellers cost nothing extra.
    """
    orders = one_row_per_order(fct_orders_df.select("order_id", "customer_id", "delivery_days"))
    buyers = dim_customers_df.select("customer_id", "customer_lat", "customer_lng")
    sellers = broadcast_if_small(
        dim_sellers_df.select("seller_id", "seller_lat", "seller_lng"), max_broadcast_rows
    )
    lines = (
        fct_order_items_df.select("order_id", "order_item_id", "seller_id")
        .join(orders, "order_id", "inner")
        .join(buyers, "customer_id", "left")
        .join(sellers, "seller_id", "left")
    )
    return lines.select(
        "order_id",
        "order_item_id",
        "seller_id",
        haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias(
            "distance_km"
        ),
        "delivery_days",
    )


def payment_mix_by_month(stg_order_payments_df: DataFrame, stg_orders_df: DataFrame) -> DataFrame:
    """Payments and paid value per purchase month and payment type.

    Payments count only when their order is known; each order contributes
    its purchase month once however often the order row repeats.
    """
    months = one_row_per_order(
        stg_orders_df.select(
            "order_id", month_start("order_purchase_timestamp").alias("purchase_month")
        )
    )
    paid = stg_order_payments_df.select("order_id", "payment_type", "payment_value").join(
        months, "order_id", "inner"
    )
    return paid.groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast(SUM_TYPE).alias("paid_value"),
    )


def review_score_by_delay(fct_orders_df: DataFrame) -> DataFrame:
    """Mean per-order review score by calendar days early (negative) or late."""
    orders = one_row_per_order(
        fct_orders_df.where(
            F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
            & F.col("avg_review_score").isNotNull()
        ).select(
            "order_id",
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias(
                "days_late"
            ),
            "avg_review_score",
        )
    )
    return orders.groupBy("days_late").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean("avg_review_score").alias("avg_review_score"),
    )


def payment_value_mismatch(fct_orders_df: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to their line value (both zero-filled)."""
    orders = one_row_per_order(
        fct_orders_df.select("order_id", "order_value", "total_payment_value")
    )
    return orders.where(F.col("total_payment_value") != F.col("order_value")).select(
        "order_id",
        "order_value",
        "total_payment_value",
        (F.col("total_payment_value") - F.col("order_value")).cast(SUM_TYPE).alias("difference"),
    )


def seller_handover_delays(fct_order_items_df: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier after their shipping limit.

    Lines of known orders with both a shipping limit and the order's carrier
    handover time count.  ``late_handovers`` are those handed over strictly
    after the limit; ``avg_hours_past_limit`` is the mean of handover minus
    limit in hours, negative when early.  Hot sellers aggregate map-side.
    """
    orders = one_row_per_order(fct_orders_df.select("order_id", "order_delivered_carrier_date"))
    lines = (
        fct_order_items_df.select("order_id", "seller_id", "shipping_limit_date")
        .join(orders, "order_id", "inner")
        .where(
            F.col("shipping_limit_date").isNotNull()
            & F.col("order_delivered_carrier_date").isNotNull()
        )
    )
    seconds = F.timestamp_diff("SECOND", "shipping_limit_date", "order_delivered_carrier_date")
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_over_lines"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias(
            "late_handovers"
        ),
        exact_mean(seconds / F.lit(3600.0)).alias("avg_hours_past_limit"),
    )
    return per_seller.select(
        "seller_id",
        "handed_over_lines",
        "late_handovers",
        (F.col("late_handovers") / F.col("handed_over_lines")).alias("late_handover_share"),
        "avg_hours_past_limit",
    )


# Reference SQL (DuckDB) over the staging models, which ``with_staging`` adds as
# CTEs.  Tests compare the payment mix with it.
PAYMENT_MIX_BY_MONTH_SQL = """
SELECT m.purchase_month, p.payment_type, count(*) AS payments,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS paid_value
FROM stg_order_payments p
JOIN (SELECT DISTINCT ON (order_id) order_id,
             CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS purchase_month
      FROM stg_orders) m ON p.order_id = m.order_id
GROUP BY m.purchase_month, p.payment_type
"""
