"""Inventory levels, valuation and stock cover by store, category and product."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from shelfgate.functions.measures import (
    merged_sales_totals,
    safe_divide,
    total,
    sum_columns,
    quantity_times_price,
)
from shelfgate.operators.acceptance import get_accepted_rows
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import ORDER_ITEMS, ORDERS, PRODUCTS, STOCKS, STORES, Table
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize_for_size_stats

STOCK_DATE = date(2024, 12, 31)
_STORE_PRODUCT_KEY = ["store_id", "product_id"]


def store_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize orders, customers, sales and stock per store, including stores with none.

    Orders of any status are included. Sales and stock are aggregated separately before the join to
    avoid fan-out. Rows that reference unknown stores are excluded.
    """
    data = RetailData(spark, source, reads=[STORES, ORDERS, ORDER_ITEMS, STOCKS])
    sales = (
        data.with_sales(data.accepted(ORDERS))
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            *merged_sales_totals(),
        )
    )
    stock = (
        data.accepted(STOCKS)
        .groupBy("store_id")
        .agg(
            F.sum("quantity").alias("stock_quantity"),
            count_distinct("product_id").alias("stocked_products"),
        )
    )
    stores = (
        data.accepted(STORES)
        .join(sales, "store_id", "left")
        .join(stock, "store_id", "left")
    )
    return (
        cast_decimals_to_double(stores)
        .fillna(0)
        .select(
            *("store_id", "store_name", "order_count", "customer_count"),
            *("total_quantity", "total_sales"),
            safe_divide("discount_sum", "discount_count").alias("avg_discount"),
            *("stock_quantity", "stocked_products"),
        )
    )


def stock_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Value stock at list price by store and category, and report the value of never-sold products.

    Products without a positive price count toward unpriced_quantity instead of stock_value.
    """
    data = RetailData(spark, source, reads=[STOCKS, PRODUCTS, ORDER_ITEMS])
    sold_products = (
        data.lines().select("product_id").distinct().withColumn("sold", lit(True))
    )
    products = data.accepted(PRODUCTS).join(sold_products, "product_id", "left")
    products = materialize_for_size_stats(
        products.select("product_id", "category_id", "list_price", "sold")
    )
    stock = join_dimension(
        data.accepted(STOCKS), products, "product_id", keys_like=data.unjudged(STOCKS)
    )
    value = when(col("list_price") > 0, quantity_times_price(col("list_price")))
    valuation = stock.groupBy("store_id", "category_id").agg(
        F.sum("quantity").alias("total_quantity"),
        total(value).alias("stock_value"),
        total(when(value.isNull(), col("quantity"))).alias("unpriced_quantity"),
        total(when(isnull("sold"), value)).alias("unsold_value"),
    )
    return cast_decimals_to_double(valuation)


def product_stock_cover(
    spark: SparkSession, source: Source, stock_date: date = STOCK_DATE, days: int = 90
) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the last `days` days.

    days_of_cover is null for products with no sales in that window. sell_through is units sold
    divided by the sum of units sold and units on hand.
    """
    data = RetailData(spark, source, reads=[PRODUCTS, STOCKS, ORDER_ITEMS, ORDERS])
    stock_by_product = data.accepted(STOCKS).groupBy("product_id")
    sales_by_product = _get_recent_lines(data, stock_date, days).groupBy("product_id")
    products = (
        data.accepted(PRODUCTS)
        .select("product_id")
        .join(
            stock_by_product.agg(F.sum("quantity").alias("stock_quantity")),
            "product_id",
            "left",
        )
        .join(
            sales_by_product.agg(F.sum("quantity").alias("sold_quantity")),
            "product_id",
            "left",
        )
        .fillna(0)
    )
    stock = col("stock_quantity")
    demand = col("sold_quantity")
    cover = products.withColumn("days_of_cover", safe_divide(stock * days, demand))
    return cover.withColumn("sell_through", safe_divide(demand, demand + stock))


def store_stock_gaps(
    spark: SparkSession, source: Source, stock_date: date = STOCK_DATE, days: int = 90
) -> DataFrame:
    """Find out-of-stock products each store sold in the last `days` days, with a transfer source.

    A gap is `sold_out` if the store's quantity is zero and `not_carried` if it has no stock record.
    The source is the store with the most stock of the product, or null if no store has any.
    """
    data = RetailData(spark, source, reads=[STOCKS, ORDER_ITEMS, ORDERS, STORES])
    stores = data.accepted(STORES).select("store_id")

    def sum_by_store_product(df: DataFrame, source_table: Table) -> DataFrame:
        matched = join_dimension(
            df, stores, "store_id", "left_semi", keys_like=data.unjudged(source_table)
        )
        return matched.groupBy(*_STORE_PRODUCT_KEY).agg(*sum_columns("quantity"))

    stock = sum_by_store_product(data.accepted(STOCKS), STOCKS)
    sales = sum_by_store_product(
        _get_recent_lines(data, stock_date, days), ORDERS
    ).toDF(*_STORE_PRODUCT_KEY, "sold_quantity")
    gap_type = when(isnull("quantity"), "not_carried").when(
        col("quantity") == 0, "sold_out"
    )
    gaps = (
        sales.join(stock, _STORE_PRODUCT_KEY, "left")
        .select(*sales.columns, gap_type.alias("gap"))
        .dropna()
    )

    max_stock_store = min_by("store_id", struct(-col("quantity"), "store_id"))
    source_stores = (
        stock.where(col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            max_stock_store.alias("source_store_id"),
            F.max("quantity").alias("source_quantity"),
        )
    )
    # A product has at most one gap per store, so this join has no hot keys.
    return gaps.join(source_stores, "product_id", "left").select(
        *gaps.columns, *source_stores.columns[1:]
    )


def _get_recent_lines(data: RetailData, end_date: date, days: int) -> DataFrame:
    """Return accepted lines in the date window with store_id, filtering by order before validation."""
    in_window = col("order_day").between(end_date - timedelta(days - 1), end_date)
    orders = materialize_for_size_stats(
        data.dated_orders().where(in_window).select("order_id", "store_id")
    )
    return get_accepted_rows(
        join_dimension(data.unjudged(ORDER_ITEMS), orders, "order_id"), ORDER_ITEMS
    )
