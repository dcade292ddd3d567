"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgate.functions.measures import safe_divide
from shelfgate.operators.grouping import aggregate_by_key
from shelfgate.operators.itemsets import find_frequent_itemsets, compute_basket_stats
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import ORDER_ITEMS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize, materialize_for_size_stats


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with confidence and lift.

    Confidence is the fraction of one product's orders that also contain the other. Lift is the
    ratio of observed co-occurrence to that expected if the products were independent.
    """
    basket_items = _get_basket_items(RetailData(spark, source))
    stats = compute_basket_stats(basket_items, min_orders)
    pairs = materialize_for_size_stats(
        find_frequent_itemsets(basket_items, min_orders, max_size=2, tally=stats)
    )
    item_support = stats.supports.select("item", "support")
    with_first_support = join_dimension(
        pairs, item_support.toDF("item_1", "holding_1"), "item_1"
    )
    with_supports = join_dimension(
        with_first_support,
        item_support.toDF("item_2", "holding_2"),
        "item_2",
        keys_like=pairs,
    )
    confidence = safe_divide("baskets", "holding_1")
    return with_supports.select(
        col("item_1").alias("product_a"),
        col("item_2").alias("product_b"),
        col("baskets").alias("pair_orders"),
        confidence.alias("confidence_ab"),
        safe_divide("baskets", "holding_2").alias("confidence_ba"),
        safe_divide(confidence * stats.baskets, "holding_2").alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_orders: int = 20, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: all sets of 2 to `max_size` products in at least `min_orders` orders.

    Product IDs in each itemset are sorted ascending and padded with nulls. Counts are exact, and
    fleet orders are counted like any other order.
    """
    itemsets = find_frequent_itemsets(
        _get_basket_items(RetailData(spark, source)), min_orders, max_size
    )
    product_columns = (
        col(f"item_{n}").alias(f"product_{n}") for n in range(1, max_size + 1)
    )
    return itemsets.select(
        *product_columns, "set_size", col("baskets").alias("order_count")
    )


def _get_basket_items(data: RetailData) -> DataFrame:
    keys = ["order_id", "product_id"]
    lines = data.lines().select(*keys)
    unvalidated_lines = data.unjudged(ORDER_ITEMS)
    basket_items = aggregate_by_key(
        lines, keys, lambda df: df.distinct(), keys_like=unvalidated_lines
    )
    return materialize(basket_items.toDF("basket", "item"))
