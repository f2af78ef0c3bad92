"""BI layer: consumer-facing order view, delivery and state summaries, KPIs.

The three views read only the core models.  The KPIs are one-row
aggregations over the order view; each has its own population, so revenue
and ticket filter on status while lateness and reviews take every order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.dates import month_start
from martspark.plans.core import SUM_TYPE

DELIVERED = "delivered"
BUYER_PLACE = ("customer_state", "customer_city")


def exact_mean(c: str | Column) -> Column:
    """Mean as a double computed from the exact sum and count (NULL over no values)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def with_buyer_place(fct_orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Order fact rows with the buyer's state and city, every order row kept.

    When ``customers`` is None the fact must already carry both columns, as
    when it was built with :func:`martspark.plans.core.fct_orders` joined to
    a buyer frame that had them; that saves a second exchange on
    ``customer_id``.
    """
    if customers is None:
        return fct_orders
    place = customers.select("customer_id", *BUYER_PLACE)
    return fct_orders.join(place, "customer_id", "left")


def bi_orders(fct_orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """One row per order fact row: status, buyer place, purchase month, value, lateness, review."""
    return with_buyer_place(fct_orders, customers).select(
        "order_id",
        "order_status",
        "customer_state",
        "customer_city",
        month_start("order_purchase_timestamp").alias("purchase_month"),
        "order_value",
        "is_late_delivery",
        "avg_review_score",
    )


def delivery_status() -> Column:
    """Delivery outcome label of the three-state lateness flag."""
    flag = F.col("is_late_delivery")
    return (
        F.when(flag == 1, F.lit("late"))
        .when(flag == 0, F.lit("on_time"))
        .when(flag.isNull(), F.lit("not_delivered"))
    )


def bi_delivery_satisfaction(fct_orders: DataFrame) -> DataFrame:
    """Orders and mean per-order review score per delivery outcome.

    Each reviewed order weighs the same; unreviewed orders count in
    ``total_orders`` only.
    """
    return fct_orders.groupBy(delivery_status().alias("delivery_status")).agg(
        F.count("order_id").alias("total_orders"),
        exact_mean("avg_review_score").alias("avg_review_score"),
    )


def bi_reviews_by_state(fct_orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Orders and mean per-order review score per buyer state (unmatched buyers: NULL state)."""
    return (
        with_buyer_place(fct_orders, customers)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            exact_mean("avg_review_score").alias("avg_review_score"),
        )
    )


def kpi_revenue_ticket(bi_orders_df: DataFrame) -> DataFrame:
    """Revenue and average ticket over orders whose status is exactly ``delivered``.

    Delivered orders without lines count with a zero value.
    """
    delivered = bi_orders_df.where(F.col("order_status") == DELIVERED)
    return delivered.agg(
        F.sum("order_value").cast(SUM_TYPE).alias("revenue"),
        exact_mean("order_value").alias("avg_ticket"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )


def kpi_late_rate(bi_orders_df: DataFrame) -> DataFrame:
    """Fraction (0 to 1) of late orders among those with a lateness verdict."""
    return bi_orders_df.agg(
        exact_mean("is_late_delivery").alias("late_rate"),
        F.count("is_late_delivery").alias("rated_orders"),
    )


def kpi_avg_review(bi_orders_df: DataFrame) -> DataFrame:
    """Unweighted mean of the per-order review scores."""
    return bi_orders_df.agg(
        exact_mean("avg_review_score").alias("avg_review_score"),
        F.count("avg_review_score").alias("reviewed_orders"),
    )


def delivery_satisfaction(stg_orders: DataFrame, reviews_rollup: DataFrame) -> DataFrame:
    """Do late or missing deliveries get worse reviews?

    The delivery summary from staged orders and the per-order review means
    alone: flag lateness, attach each order's mean score and group by
    outcome.  Same rows as :func:`bi_delivery_satisfaction` over the fact.
    """
    from martspark.plans.core import late_flag

    flagged = stg_orders.select("order_id", late_flag().alias("is_late_delivery"))
    return bi_delivery_satisfaction(flagged.join(reviews_rollup, "order_id", "left"))


# SQL of the published BI views.  ``{fct_orders}`` and ``{dim_customers}``
# name the stored core tables; the views read nothing else.
BI_ORDERS_VIEW_SQL = """
SELECT f.order_id, f.order_status, c.customer_state, c.customer_city,
       CAST(trunc(to_date(f.order_purchase_timestamp), 'MM') AS timestamp_ntz) AS purchase_month,
       f.order_value, f.is_late_delivery, f.avg_review_score
FROM {fct_orders} f LEFT JOIN {dim_customers} c ON f.customer_id = c.customer_id
"""

BI_DELIVERY_SATISFACTION_VIEW_SQL = """
SELECT CASE WHEN is_late_delivery = 1 THEN 'late'
            WHEN is_late_delivery = 0 THEN 'on_time'
            WHEN is_late_delivery IS NULL THEN 'not_delivered' END AS delivery_status,
       count(order_id) AS total_orders,
       try_divide(CAST(sum(avg_review_score) AS double),
                  CAST(count(avg_review_score) AS double)) AS avg_review_score
FROM {fct_orders}
GROUP BY 1
"""

BI_REVIEWS_BY_STATE_VIEW_SQL = """
SELECT c.customer_state, count(*) AS total_orders,
       try_divide(CAST(sum(f.avg_review_score) AS double),
                  CAST(count(f.avg_review_score) AS double)) AS avg_review_score
FROM {fct_orders} f LEFT JOIN {dim_customers} c ON f.customer_id = c.customer_id
GROUP BY c.customer_state
"""

BI_VIEWS = {
    "bi_orders": BI_ORDERS_VIEW_SQL,
    "bi_delivery_satisfaction": BI_DELIVERY_SATISFACTION_VIEW_SQL,
    "bi_reviews_by_state": BI_REVIEWS_BY_STATE_VIEW_SQL,
}


# Reference SQL (DuckDB) over the staging models, which ``with_staging`` adds as
# CTEs.  Tests compare the headline job with it.
DELIVERY_SATISFACTION_FROM_RAW_SQL = """
SELECT CASE WHEN f.is_late_delivery = 1 THEN 'late' WHEN f.is_late_delivery = 0 THEN 'on_time'
            ELSE 'not_delivered' END AS delivery_status,
       count(f.order_id) AS total_orders, CAST(avg(r.avg_review_score) AS DOUBLE) AS avg_review_score
FROM (SELECT order_id,
             CASE WHEN order_delivered_customer_date IS NULL THEN NULL
                  WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1
                  ELSE 0 END AS is_late_delivery
      FROM stg_orders) f
LEFT JOIN (SELECT order_id, avg(review_score) AS avg_review_score
           FROM stg_order_reviews GROUP BY order_id) r ON f.order_id = r.order_id
GROUP BY 1
"""
