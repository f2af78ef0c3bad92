"""Daily operations: orders on their way, and products that leave together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martspark.operators.lookup import lookup_join, materialize


def _event(day: Column, bought: int = 0, delivered: int = 0, overdue: int = 0) -> Column:
    """What changes on a day."""
    changes = {"bought": bought, "delivered": delivered, "overdue": overdue}
    return F.struct(day.alias("day"), *(F.lit(change).cast("long").alias(name) for name, change in changes.items()))


def order_backlog(stg_orders: DataFrame) -> DataFrame:
    """Orders bought, delivered, still open and overdue at the end of every calendar day.

    Covers each day from the first purchase to the last delivery.  Orders that
    were never delivered, or before they were bought, are left out.  An order
    is overdue from its estimated day on, until it is delivered; without an
    estimate it never is.  Orders become changes per day, so that only one
    short row a day is put in order.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = (
        stg_orders.where(delivered >= bought).dropDuplicates(["order_id"])
        .select(
            F.to_date(bought).alias("start"), F.to_date(delivered).alias("end"),
            F.to_date("order_estimated_delivery_date").alias("due"),
        )
    )
    late_from = F.when(F.col("due") < F.col("end"), F.greatest("due", "start"))
    was_late = late_from < F.col("end")
    events = F.array(
        _event(F.col("start"), bought=1), _event(F.col("end"), delivered=1),
        F.when(was_late, _event(late_from, overdue=1)), F.when(was_late, _event(F.col("end"), overdue=-1)),
    )
    changes = materialize(
        orders.select(F.inline(F.array_compact(events))).groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("bought", "delivered", "overdue")))
    )
    days = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = days.join(changes, "day", "left").fillna(0)
    return daily.select(
        "day", "bought", "delivered",
        F.sum(F.col("bought") - F.col("delivered")).over(so_far).alias("open_orders"),
        F.sum("overdue").over(so_far).alias("overdue_orders"),
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    An order is the set of its products; quantities and repeated lines play no
    part, and lines without an order or product are left out.  ``lift`` above 1
    means that the two are bought together more often than if buyers chose them
    independently.
    """
    baskets = materialize(
        lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    )
    held = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    one, other = (baskets.select("order_id", F.col("product_id").alias(side)) for side in ("product_a", "product_b"))
    pairs = (
        one.join(other, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        counts = held.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = lookup_join(pairs, counts, f"product_{side}", "inner")
    whole = baskets.agg(F.countDistinct("order_id").alias("baskets"))  # one row
    together, chance = F.col("orders_together").cast("double"), F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.crossJoin(F.broadcast(whole)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together * F.col("baskets") / chance).alias("lift"),
    )
