"""Learned models over the order fact, trained and scored with Spark ML.

Features are built with built-in expressions on one row per order; the
train/test split is a hash of ``order_id``, so it is the same on every run
and every cluster without a shuffle or a random seed.  Fitting is
distributed (one aggregation pass per optimizer iteration) and scoring is a
projection, so both grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.operators.lookup import materialize

from martspark.functions.dates import calendar_days
from martspark.plans.analytics import one_row_per_order

# Share of orders, by hash of the order id, held out for evaluation.
TEST_PERCENT = 20


def split_label(order_id: Column, test_percent: int = TEST_PERCENT) -> Column:
    """``'test'`` for a stable ``test_percent`` share of order ids, else ``'train'``."""
    bucket = F.pmod(F.xxhash64(order_id), F.lit(100))
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def _num(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double"), F.lit(0.0))


def review_features(fct_orders_df: DataFrame) -> DataFrame:
    """One row per reviewed order: delivery, value, freight and line features and the score."""
    orders = one_row_per_order(fct_orders_df.where(F.col("avg_review_score").isNotNull()))
    delivered = F.col("order_delivered_customer_date").isNotNull()
    days_late = calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return orders.select(
        "order_id",
        split_label(F.col("order_id")).alias("split"),
        F.col("avg_review_score").cast("double").alias("label"),
        F.when(delivered, 0.0).otherwise(1.0).alias("not_delivered"),
        _num("is_late_delivery").alias("late"),
        _num("delivery_days").alias("delivery_days"),
        _num(F.greatest(days_late, F.lit(0))).alias("days_past_estimate"),
        _num(F.log1p(F.col("order_value").cast("double"))).alias("log_order_value"),
        _num(F.log1p(F.col("freight_value").cast("double"))).alias("log_freight_value"),
        _num(F.try_divide(F.col("freight_value"), F.col("order_value"))).alias("freight_share"),
        _num("total_items_quantity").alias("lines"),
        _num("total_payments_count").alias("payments"),
    )


REVIEW_FEATURES = (
    "not_delivered",
    "late",
    "delivery_days",
    "days_past_estimate",
    "log_order_value",
    "log_freight_value",
    "freight_share",
    "lines",
    "payments",
)


def review_score_model(fct_orders_df: DataFrame) -> DataFrame:
    """Predict each reviewed order's mean review score; fit on the train share.

    Returns every reviewed order with ``split``, the actual score and
    ``predicted_score`` (clipped to the 1-5 scale).
    """
    data = materialize(review_features(fct_orders_df))
    assembler = VectorAssembler(inputCols=list(REVIEW_FEATURES), outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)
    model = Pipeline(stages=[assembler, regression]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "order_id",
        "split",
        F.col("label").alias("avg_review_score"),
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_score"),
    )


def review_model_quality(predictions: DataFrame) -> DataFrame:
    """Held-out RMSE of the model against always predicting the training mean."""
    train_mean = predictions.where(F.col("split") == "train").agg(F.avg("avg_review_score")).first()[0]
    test = predictions.where(F.col("split") == "test").withColumn("baseline", F.lit(train_mean))
    evaluator = RegressionEvaluator(labelCol="avg_review_score", metricName="rmse")
    model_rmse = evaluator.setPredictionCol("predicted_score").evaluate(test)
    baseline_rmse = evaluator.setPredictionCol("baseline").evaluate(test)
    return predictions.sparkSession.createDataFrame(
        [(model_rmse, baseline_rmse)], "rmse double, baseline_rmse double"
    )


def late_features(orders_with_state: DataFrame) -> DataFrame:
    """One row per order with a lateness verdict: facts known at purchase time, and the verdict."""
    orders = one_row_per_order(orders_with_state.where(F.col("is_late_delivery").isNotNull()))
    purchase = F.col("order_purchase_timestamp")
    return orders.select(
        "order_id",
        split_label(F.col("order_id")).alias("split"),
        F.col("is_late_delivery").cast("double").alias("label"),
        _num(calendar_days(purchase, "order_estimated_delivery_date")).alias("promised_days"),
        F.coalesce(F.month(purchase).cast("string"), F.lit("unknown")).alias("month"),
        _num(F.dayofweek(purchase)).alias("weekday"),
        _num(F.hour(purchase)).alias("hour"),
        _num(F.log1p(F.col("order_value").cast("double"))).alias("log_order_value"),
        _num(F.log1p(F.col("freight_value").cast("double"))).alias("log_freight_value"),
        _num("total_items_quantity").alias("lines"),
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("state"),
    )


LATE_FEATURES = (
    "promised_days",
    "weekday",
    "hour",
    "log_order_value",
    "log_freight_value",
    "lines",
)


def late_delivery_model(orders_with_state: DataFrame) -> DataFrame:
    """Predict whether an order arrives after its estimate, from purchase-time facts.

    ``orders_with_state`` is the order fact carrying the buyer's
    ``customer_state``.  Returns every order with a verdict, its ``split``,
    the actual flag, ``late_probability`` and the predicted flag.
    """
    data = materialize(late_features(orders_with_state))
    indexer = StringIndexer(
        inputCols=["state", "month"], outputCols=["state_index", "month_index"],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=["state_index", "month_index"], outputCols=["state_vector", "month_vector"],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*LATE_FEATURES, "state_vector", "month_vector"], outputCol="features"
    )
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.01, standardization=True
    )
    model = Pipeline(stages=[indexer, encoder, assembler, classifier]).fit(
        data.where(F.col("split") == "train")
    )
    scored = model.transform(data).withColumn("late_probability", vector_to_array("probability")[1])
    # Late orders are rare, so as many are called late as the training orders were.
    training = scored.where(F.col("split") == "train")
    share = training.agg(F.avg("label")).first()[0] or 0.0
    cut = training.approxQuantile("late_probability", [1 - share], 0.001)
    return scored.select(
        "order_id",
        "split",
        F.col("label").cast("int").alias("is_late_delivery"),
        "late_probability",
        (F.col("late_probability") > (cut[0] if cut else 0.5)).cast("int").alias("predicted_late"),
    )


def late_model_quality(predictions: DataFrame) -> DataFrame:
    """Held-out area under the ROC curve of the lateness model."""
    test = predictions.where(F.col("split") == "test").select(
        F.col("is_late_delivery").cast("double").alias("label"),
        F.col("late_probability").alias("score"),
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC"
    ).evaluate(test)
    return predictions.sparkSession.createDataFrame([(auc,)], "auc double")
