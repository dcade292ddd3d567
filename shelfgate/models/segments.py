"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, log1p, stddev_pop

from shelfgate.analytics.customers import compute_customer_activity
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.schema import ORDER_ITEMS, ORDERS
from shelfgate.sources.retail import RetailData, Source

_MEASURES = ("recency_days", "order_count", "total_sales")


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, max_iterations: int = 30
) -> DataFrame:
    """Cluster buyers into RFM segments, numbered from 0.

    Each feature is log1p-transformed and standardized so that neither outliers nor the currency
    unit dominates the clustering. K-means stops after `max_iterations` if it has not converged.
    """
    data = RetailData(spark, source, reads=[ORDERS, ORDER_ITEMS])
    customers = cast_decimals_to_double(compute_customer_activity(data))
    log_features = [log1p(name) for name in _MEASURES]
    stats = customers.agg(
        *(array(F.mean(x), stddev_pop(x)) for x in log_features)
    ).first()
    standardized = (
        (x - mean) / (stddev or 1) for x, (mean, stddev) in zip(log_features, stats)
    )
    features = array(*standardized)
    # K-means cannot produce more clusters than there are distinct points.
    num_clusters = customers.select(features).distinct().limit(segments).count()
    if num_clusters < 2:
        return customers.withColumn("segment", lit(0))

    features_df = customers.withColumn("features", array_to_vector(features))
    kmeans = KMeans(
        k=num_clusters,
        seed=0,
        maxIter=max_iterations,
        tol=0.02,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
