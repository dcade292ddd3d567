"""Shipping lead times and order backlog, based on calendar dates and ignoring time of day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnotnull,
    lit,
    stack,
    trunc,
    when,
)

from shelfgate.functions.measures import safe_divide, total
from shelfgate.functions.text import clean_code
from shelfgate.operators.frames import compute_daily_levels
from shelfgate.sources.retail import RetailData, Source


def with_shipping_days(orders: DataFrame) -> DataFrame:
    """Add required_day and shipped_day date columns to orders that already have order_day."""
    date_columns = {
        f"{prefix}_day": col(f"{prefix}_date").cast("date")
        for prefix in ("required", "shipped")
    }
    return orders.withColumns(date_columns)


def get_active_orders(data: RetailData) -> DataFrame:
    """Return dated, non-cancelled orders with the columns added by `with_shipping_days`."""
    orders = data.dated_orders(cancelled=clean_code(col("order_status")) == "CANCELLED")
    return with_shipping_days(orders.where(~col("cancelled")))


def shipping_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order-to-ship lead times and late shipment counts per store and month.

    Orders with a ship date before their order date are treated as unshipped. Percentiles are exact
    and are computed from a histogram of lead times in days.
    """
    lead_time = datediff("shipped_day", "order_day")
    month = trunc("order_day", "month").alias("order_month")
    is_late = col("required_day") < col("shipped_day")
    histogram = (
        with_shipping_days(RetailData(spark, source).dated_orders())
        .groupBy("store_id", month, when(lead_time >= 0, lead_time).alias("days"))
        .agg(
            count("*").alias("orders"),
            count_if(is_late & (lead_time >= 0)).alias("late"),
        )
    )
    shipped_count = when(isnotnull("days"), col("orders"))
    month_window = Window.partitionBy("store_id", "order_month")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(shipped_count).over(month_window.orderBy("days")),
            "all_shipped": F.sum(shipped_count).over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("so_far") * 100 >= col("all_shipped") * percent
        return F.min(when(meets_threshold, col("days")))

    return cumulative.groupBy("store_id", "order_month").agg(
        F.sum("orders").alias("order_count"),
        total(shipped_count).alias("shipped_count"),
        F.sum("late").alias("late_count"),
        safe_divide(F.sum(shipped_count * col("days")), F.sum(shipped_count)).alias(
            "avg_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def open_order_backlog(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Count open (unshipped) and overdue orders per store and day.

    Cancelled orders are excluded. Each open or overdue interval emits a +1 delta at its start and a
    -1 delta at its end, so the cost per order does not depend on how long it stays open.
    """
    active_orders = get_active_orders(RetailData(spark, source))
    order_day = col("order_day")
    shipped_day = col("shipped_day")
    overdue_from = when(
        isnotnull("required_day"), greatest(order_day, date_add("required_day", 1))
    )

    def build_deltas(
        start: Column, open_delta: int, overdue_delta: int
    ) -> list[Column | int]:
        start_day = when(shipped_day.isNull() | (start < shipped_day), start)
        return [
            start_day,
            open_delta,
            overdue_delta,
            when(start < shipped_day, shipped_day),
            -open_delta,
            -overdue_delta,
        ]

    # A zero delta on first_day ensures each store has rows for the days before its first order.
    values = [
        lit(value)
        for value in (
            first_day,
            0,
            0,
            *build_deltas(order_day, 1, 0),
            *build_deltas(overdue_from, 0, 1),
        )
    ]
    columns = "backlog_day", "open_orders", "overdue_orders"
    deltas = (
        active_orders.select(
            "store_id", stack(lit(len(values) // 3), *values).alias(*columns)
        )
        .dropna()
        .withColumn("backlog_day", greatest("backlog_day", lit(first_day)))
    )
    return compute_daily_levels(deltas, "store_id", "backlog_day", last_day)
