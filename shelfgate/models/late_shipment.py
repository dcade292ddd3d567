"""Predict the probability that an order ships late from features available at order time.

Uses logistic regression on days allowed to ship, store, seasonality and order size. Features are
hashed, so stores not seen in training need no special handling.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, datediff, dayofyear, lit, log1p, sin

from shelfgate.analytics.shipping import with_shipping_days
from shelfgate.functions.measures import zero_if_null
from shelfgate.functions.values import clip
from shelfgate.schema import ORDER_ITEMS, ORDERS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.storage import replacing
from shelfgate.workspace import materialize, resolve_output_folder

_MODEL_NAME = "late_shipment_model"
_CATEGORICAL_FEATURES = ["days_allowed", "store_id"]
_NUMERIC_FEATURES = ["season_sin", "season_cos", "log_lines", "is_bulk"]
_BULK_LINE_THRESHOLD = 20
_DAYS_ALLOWED_CAP = 14


def late_shipment_risk(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
    ample_days: int = _DAYS_ALLOWED_CAP,
    max_iterations: int = 40,
) -> DataFrame:
    """Train and save a model on orders before `cutoff`, then score orders from `cutoff` onwards.

    was_late is the actual outcome, or null if not yet shipped. If the training set is empty, no
    model is saved and every probability is 0.5. days_allowed is a categorical feature capped at
    `ample_days`. Training stops after `max_iterations` if it has not converged.
    """
    orders = materialize(_build_order_features(spark, source, ample_days))
    training_df = orders.where(col("order_day") < cutoff).dropna(subset=["was_late"])
    scoring_df = orders.where(col("order_day") >= cutoff)
    if training_df.isEmpty():
        return scoring_df.select(
            "order_id", "was_late", lit(0.5).alias("late_probability")
        )

    labelled = _hash_features(training_df).withColumn(
        "label", col("was_late").cast("double")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=max_iterations, tol=1e-4
    )
    model = estimator.fit(labelled)
    with replacing(
        spark, f"{resolve_output_folder(spark, output_dir)}/{_MODEL_NAME}"
    ) as staging_path:
        model.save(staging_path)
    return _score_orders(model, scoring_df)


def score_late_shipments(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    ample_days: int = _DAYS_ALLOWED_CAP,
) -> DataFrame:
    """Score all orders with the model that `late_shipment_risk` saved in `output_dir`.

    `ample_days` must match the value used in training.
    """
    model = LogisticRegressionModel.load(f"{output_dir}/{_MODEL_NAME}")
    return _score_orders(model, _build_order_features(spark, source, ample_days))


def _build_order_features(
    spark: SparkSession, source: Source, ample_days: int
) -> DataFrame:
    data = RetailData(spark, source, reads=[ORDERS, ORDER_ITEMS])
    orders = with_shipping_days(data.dated_orders()).dropna(subset=["required_day"])
    angle = dayofyear("order_day") * (2 * math.pi / 365.25)
    line_count = zero_if_null("line_count")
    return data.with_sales(orders).select(
        *("order_id", "order_day", "store_id"),
        (col("shipped_day") > col("required_day")).alias("was_late"),
        clip(datediff("required_day", "order_day"), -1, ample_days).alias(
            "days_allowed"
        ),
        sin(angle).alias("season_sin"),
        cos(angle).alias("season_cos"),
        log1p(line_count).alias("log_lines"),
        (line_count >= _BULK_LINE_THRESHOLD).cast("double").alias("is_bulk"),
    )


def _hash_features(orders: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=1 << 14,
        inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
    )
    return hasher.transform(orders)


def _score_orders(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    late_probability = vector_to_array(col("probability"))[1].alias("late_probability")
    return model.transform(_hash_features(orders)).select(
        "order_id", "was_late", late_probability
    )
