"""Streaming jobs: staged orders, orders per day, and review means per order.

Sources are folders of raw Parquet files with the raw tables' text columns;
files are taken oldest first.  With ``available_now`` a job processes what
has arrived, in batches, and stops; without it the job keeps running.  A batch
takes ``max_files_per_trigger`` files, or files of ``max_bytes_per_trigger``
together.  Every batch visits all partitions of the state, so many small files
are better taken by their size.  Progress and state live under
``checkpoint_location``, which must be on shared storage.

State grows with the number of distinct keys (orders), spread over the
state store's partitions; on large clusters use the RocksDB state store
provider so state lives on executor disks rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from martspark.plans.staging import (
    ORDER_REVIEWS_SPEC,
    ORDERS_SPEC,
    stg_order_reviews,
    stg_orders,
)
from martspark.streaming.changelog import latest, write_changes

RAW_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)

STAGED_ORDER_COLUMNS = tuple(name for name, _ in ORDERS_SPEC)
STAGED_REVIEW_COLUMNS = tuple(name for name, _ in ORDER_REVIEWS_SPEC)


def _text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_raw_stream(
    spark: SparkSession,
    source_dir: str,
    columns,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of raw rows from Parquet files arriving in ``source_dir``.

    A batch is bounded by files or by bytes, not by both.
    """
    reader = spark.readStream.schema(_text_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(source_dir)


def _start(writer, checkpoint_location: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stage_orders_stream(
    spark: SparkSession,
    source_dir: str,
    target_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage streamed raw orders into a Parquet table holding one row per ``order_id``.

    Repeated order rows are identical copies, so keeping the first row of
    each order id is an upsert; the seen ids are the job's state, so a copy
    arriving however late adds nothing.  The file sink commits each batch
    atomically through its log, so replays never double rows.
    """
    raw = read_raw_stream(spark, source_dir, RAW_ORDER_COLUMNS, max_files_per_trigger, max_bytes_per_trigger)
    staged = stg_orders(raw).dropDuplicates(["order_id"])
    writer = staged.writeStream.format("parquet").option("path", target_path).outputMode("append")
    return _start(writer, checkpoint_location, available_now)


def read_staged_orders(spark: SparkSession, target_path: str) -> DataFrame:
    """The staged-order table written by :func:`stage_orders_stream`."""
    return spark.read.parquet(target_path).select(*STAGED_ORDER_COLUMNS)


def daily_orders_stream(
    spark: SparkSession,
    source_dir: str,
    target_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of distinct orders per purchase day.

    Order ids are deduplicated in state first, so a repeated row never
    counts twice, and a late row still counts in its own day.  Each batch
    emits the days whose count changed.
    """
    raw = read_raw_stream(spark, source_dir, RAW_ORDER_COLUMNS, max_files_per_trigger, max_bytes_per_trigger)
    days = (
        stg_orders(raw)
        .select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .dropDuplicates(["order_id"])
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    writer = days.writeStream.outputMode("update").foreachBatch(write_changes(target_path))
    return _start(writer, checkpoint_location, available_now)


def read_daily_orders(spark: SparkSession, target_path: str) -> DataFrame:
    """Current order count of every purchase day."""
    return latest(spark, target_path, ["purchase_date"]).select(
        "purchase_date", F.col("orders").cast("bigint").alias("orders")
    )


def review_scores_stream(
    spark: SparkSession,
    source_dir: str,
    target_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running mean review score per order, updated as later reviews arrive.

    The state keeps the sum and count of non-null scores per order; each
    batch emits the orders whose mean changed.
    """
    raw = read_raw_stream(spark, source_dir, RAW_REVIEW_COLUMNS, max_files_per_trigger, max_bytes_per_trigger)
    means = (
        stg_order_reviews(raw)
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scores"))
        .select(
            "order_id",
            F.try_divide(F.col("score_sum").cast("double"), F.col("scores").cast("double")).alias(
                "avg_review_score"
            ),
        )
    )
    writer = means.writeStream.outputMode("update").foreachBatch(write_changes(target_path))
    return _start(writer, checkpoint_location, available_now)


def read_review_scores(spark: SparkSession, target_path: str) -> DataFrame:
    """Current mean review score of every order."""
    return latest(spark, target_path, ["order_id"]).select("order_id", "avg_review_score")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish, raising its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
