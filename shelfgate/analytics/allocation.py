"""Allocation of on-hand stock to open orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, least, lit

from shelfgate.analytics.inventory import STOCK_DATE
from shelfgate.analytics.shipping import get_active_orders
from shelfgate.operators.frames import union_all
from shelfgate.operators.joins import join_dimension
from shelfgate.operators.sequences import partition_and_order, sum_preceding
from shelfgate.schema import ORDER_ITEMS, ORDERS, STOCKS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize, materialize_for_size_stats

_STORE_PRODUCT_KEY = ["store_id", "product_id"]
_ALLOCATION_ORDER = ["order_date", "order_id"]


def open_order_allocation(
    spark: SparkSession, source: Source, stock_date: date = STOCK_DATE
) -> DataFrame:
    """Allocate each store's stock to its open orders in FIFO order and report shortages.

    An order receives the lesser of the ordered quantity and the remaining stock, even if its other
    products are short. It is ready when all of its products are fully allocated.
    """
    data = RetailData(spark, source, reads=[ORDERS, ORDER_ITEMS, STOCKS])
    is_unshipped = isnull("shipped_day") | (col("shipped_day") > stock_date)
    is_open = (col("order_day") <= stock_date) & is_unshipped & isnotnull("store_id")
    orders = materialize_for_size_stats(
        get_active_orders(data).where(is_open).select("store_id", *_ALLOCATION_ORDER)
    )
    lines = join_dimension(
        data.lines(), orders, "order_id", keys_like=data.unjudged(ORDER_ITEMS)
    )

    # Stock rows have a null date and sort first; each order then reduces the running balance.
    demand = lines.select(
        *_STORE_PRODUCT_KEY, *_ALLOCATION_ORDER, (-col("quantity")).alias("quantity")
    )
    movements = union_all([demand, data.accepted(STOCKS)]).groupBy(
        *_STORE_PRODUCT_KEY, *_ALLOCATION_ORDER
    )
    sorted_movements = partition_and_order(
        movements.agg(F.sum("quantity").alias("quantity")),
        _STORE_PRODUCT_KEY,
        _ALLOCATION_ORDER,
    )
    balances = sorted_movements.scan(
        balance=sum_preceding(col("quantity"))
    ).rows.dropna(subset=["order_id"])
    ordered = -col("quantity")
    allocated = greatest(least("balance", ordered), lit(0))
    quantities = {
        "ordered": ordered,
        "allocated": allocated,
        "short": ordered - allocated,
    }
    quantity_columns = (
        value.alias(f"{name}_quantity") for name, value in quantities.items()
    )
    allocations = materialize(
        balances.select("order_id", "product_id", "store_id", *quantity_columns)
    )

    is_ready = (F.max("short_quantity") == 0).alias("order_ready")
    return join_dimension(
        allocations, allocations.groupBy("order_id").agg(is_ready), "order_id"
    )
