"""Approximate aggregates using bounded-size sketches, for tables too large for exact counts each run.

Distinct counts use theta sketches, which retain the smallest hashes of a set. An estimate therefore
depends only on the distinct values, not on row order, duplicates or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from shelfgate.functions.measures import sum_columns
from shelfgate.schema import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS, STOCKS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import resolve_output_folder, publish_table

# 2^13 hashes: 64 KiB, exact up to 8,192 values, with a standard error of 1.1% above that.
_SKETCH_LG_NOM_ENTRIES = 13
_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Keeps the error of a product's count below 0.05% of all lines.
_MAX_TRACKED_PRODUCTS = 6_000
_BEST_SELLER_SHARE = 0.0045
_MERGE_GROUPS = 256


def approx_category_stocks(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact units on hand and approximate distinct store and product counts per category.

    Only one sketch per category and task is shuffled, whereas the exact report shuffles every
    distinct store and product.
    """
    data = RetailData(spark, source, reads=[STOCKS, PRODUCTS, CATEGORIES])
    stock = data.with_product(data.accepted(STOCKS), "category_name", origin=STOCKS)
    return stock.groupBy("category_name").agg(
        F.sum("quantity").alias("total_quantity"),
        theta_sketch_estimate(_theta_sketch("store_id")).alias("store_coverage"),
        theta_sketch_estimate(_theta_sketch("product_id")).alias("unique_products"),
    )


def approx_category_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per category and estimate distinct buyers for each period.

    Distinct counts are not additive, but sketches are mergeable: a customer who buys in several
    months counts once for the year. Periods are months (`2023-04`), years (`2023`) and `all`.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS, PRODUCTS])
    lines = data.with_product(
        data.dated_lines("order_day", "customer_id"), "category_id"
    )
    summaries = lines.groupBy(
        "category_id", trunc("order_day", "month").alias("month")
    ).agg(count("*").alias("line_count"), _theta_sketch("customer_id").alias("buyers"))
    path = (
        f"{resolve_output_folder(spark, output_dir)}/category_reach_summaries.parquet"
    )
    return estimate_reach_by_period(publish_table(summaries, path))


def estimate_reach_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up the monthly summaries into monthly, yearly and all-time reach estimates."""
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    buyer_estimate = theta_sketch_estimate(
        theta_union_agg("buyers", _SKETCH_LG_NOM_ENTRIES)
    )
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(*sum_columns("line_count"), buyer_estimate.alias("customer_estimate"))
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of each store's order values.

    An order's value is the sum of its line amounts; orders without lines are excluded. Using a
    sketch avoids sorting the largest store's orders.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS])
    orders = data.with_sales(data.accepted(ORDERS)).dropna(
        subset=["store_id", "total_sales"]
    )
    probabilities = [percent / 100 for percent in _PERCENTILES]
    quantiles = percentile_approx(
        col("total_sales").cast("double"), probabilities, _PERCENTILE_ACCURACY
    )
    per_store = orders.groupBy("store_id").agg(
        count("*").alias("order_count"),
        lit(list(_PERCENTILES)).alias("percentile"),
        quantiles.alias("order_value"),
    )
    exploded_quantiles = inline(arrays_zip("percentile", "order_value"))
    return per_store.select("store_id", "order_count", exploded_quantiles).select(
        "store_id", "percentile", "order_count", "order_value"
    )


def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Find every product on at least 0.5% of the order lines, and none on fewer than 0.4%.

    Each task builds one frequent-items sketch. The sketches are merged in two stages so that no
    single task has to read them all.
    """
    lines = RetailData(spark, source).lines()
    grouped = lines.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(product_id, {_MAX_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
        count("*").alias("total_lines"),
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS})").alias("sketch"),
        *sum_columns("total_lines"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / _BEST_SELLER_SHARE)})")
    estimates = inline(top_k).alias("product_id", "line_estimate")
    products = merged.select(estimates, "total_lines")
    return products.where(
        col("line_estimate") >= col("total_lines") * _BEST_SELLER_SHARE
    )


def _theta_sketch(column: str) -> Column:
    return theta_sketch_agg(column, _SKETCH_LG_NOM_ENTRIES)
