"""Customer RFM scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    months_between,
    trunc,
    when,
)

from shelfgate.functions.measures import MONEY, safe_divide, sum_columns
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.operators.sequences import (
    partition_and_order,
    sum_over_key,
    sum_preceding,
)
from shelfgate.schema import ORDER_ITEMS, ORDERS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize

_NUM_SCORES = 5


def compute_customer_activity(data: RetailData) -> DataFrame:
    """Return each buyer's totals and recency_days, relative to the latest order in the dataset."""
    orders = data.with_sales(data.dated_orders())
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max("order_day").alias("last_day"),
            count("*").alias("order_count"),
            *sum_columns("total_sales"),
        )
    )
    (latest_day,) = customers.agg(F.max("last_day")).first()
    recency = datediff(lit(latest_day), "last_day").alias("recency_days")
    return customers.select("customer_id", recency, "order_count", "total_sales")


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and monetary value.

    Ties get the same score. Scoring only needs each score's lower threshold, so the customer rows
    are neither sorted nor joined.
    """
    customers = compute_customer_activity(
        RetailData(spark, source, reads=[ORDERS, ORDER_ITEMS])
    )
    metrics = {
        "recency_score": (-col("recency_days")).cast(MONEY),
        "frequency_score": col("order_count").cast(MONEY),
        "money_score": col("total_sales").cast(MONEY),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(customers, metrics).collect()
    ):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return cast_decimals_to_double(customers.withColumns(scores))


def _compute_score_thresholds(
    customers: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Return the minimum metric value for each score, at most five rows per metric."""
    values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    ranked = partition_and_order(
        values.groupBy("measure", "merit").count(), ["measure"], ["merit"]
    ).scan(worse=sum_preceding(col("count")), everyone=sum_over_key(col("count")))
    score = (1 + expr(f"{_NUM_SCORES} * worse div everyone")).alias("score")
    return ranked.rows.groupBy("measure", score).agg(F.min("merit"))


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Retention is the fraction of the cohort that is active in a month, so it starts at 1. Orders of
    any status are included.
    """
    orders = RetailData(spark, source).dated_orders()
    # Pre-aggregate so each window partition has one row per month, even for the walk-in customer.
    monthly_orders = orders.groupBy(
        "customer_id", trunc("order_day", "month").alias("month")
    ).count()
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        monthly_orders.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": safe_divide("active_customers", cohort_size),
        }
    )
