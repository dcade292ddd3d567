"""Definitions of the four standard reports.

Inputs are used as is: null join keys never match, unmatched rows are dropped and duplicate IDs
fan out. Sales use the order item price, not the catalogue price. Categories are grouped by name,
so IDs that share a name are merged, and a store with zero stock still counts towards coverage.
Where the measures allow it, facts are pre-aggregated per product before joining the catalogue,
so best-selling products do not skew the join.

`scope` lists extra key columns present in every input, to report on many retailers in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shelfgate.functions.measures import (
    merged_sales_totals,
    rounded_mean,
    sales_measures,
    sales_totals,
    total,
)
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import CATEGORIES, ORDER_ITEMS, PRODUCTS, STOCKS, Table


def get_product_names(products: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct names per product_id, with each name's row count as `matches`."""
    non_null_df = products.dropna(subset=["product_id", "product_name"])
    return non_null_df.groupBy(*scope, "product_id", "product_name").agg(
        count("*").alias("matches")
    )


def get_category_names(
    products: DataFrame, categories: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the category names per product_id, with each name's joined row count as `matches`."""
    non_null_df = categories.dropna(subset=["category_name"])
    name_counts_df = non_null_df.groupBy(*scope, "category_id", "category_name").count()
    return (
        join_dimension(products, name_counts_df, [*scope, "category_id"])
        .groupBy(*scope, "product_id", "category_name")
        .agg(F.sum("count").alias("matches"))
    )


def aggregate_product_sales(
    order_items: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate typed order items into the per-product totals used by the sales reports."""
    return order_items.groupBy(*scope, "product_id").agg(*sales_totals())


def category_sales(
    sold: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    sales_by_id_df = _aggregate_sales_by(sold, products, ["category_id"], scope)
    joined_df = join_dimension(
        categories.dropna(subset=["category_name"]),
        sales_by_id_df,
        [*scope, "category_id"],
    )
    sales_by_name_df = joined_df.groupBy(*scope, "category_name").agg(
        *merged_sales_totals()
    )
    return sales_by_name_df.select(*scope, "category_name", *sales_measures())


def product_sales(
    sold: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    keys = ["product_id", "product_name"]
    sales_df = _aggregate_sales_by(sold, products.dropna(subset=keys), keys, scope)
    return sales_df.select(*scope, *keys, *sales_measures())


def category_stocks(
    stocks: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    joined_df = join_dimension(
        stocks, get_category_names(products, categories, scope), [*scope, "product_id"]
    )
    return joined_df.groupBy(*scope, "category_name").agg(
        total(col("quantity") * col("matches")).alias("total_quantity"),
        count_distinct("store_id").alias("store_coverage"),
        count_distinct("product_id").alias("unique_products"),
    )


def product_stocks(
    stocks: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    keys = [*scope, "product_id"]
    totals_df = stocks.groupBy(*keys).agg(
        total("quantity").alias("total_quantity"),
        count_distinct("store_id").alias("store_coverage"),
    )
    joined_df = join_dimension(
        get_product_names(products, scope), totals_df, keys, keys_like=products
    )
    quantity = (col("total_quantity") * col("matches")).alias("total_quantity")
    return with_stock_per_store(
        joined_df.select(*keys, "product_name", quantity, "store_coverage")
    )


def with_stock_per_store(totals_df: DataFrame) -> DataFrame:
    mean = rounded_mean("total_quantity", "store_coverage")
    return totals_df.withColumn("avg_stock_per_store", mean)


def _aggregate_sales_by(
    sold: DataFrame,
    products: DataFrame,
    group_columns: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    joined_df = join_dimension(products, sold, [*scope, "product_id"])
    return joined_df.groupBy(*scope, *group_columns).agg(*merged_sales_totals())


@dataclass(frozen=True, eq=False)
class Report:
    """A report's key columns and the required columns of each input, with the fact table first.

    `build` takes the inputs in that order, with order items aggregated by `aggregate_product_sales`.
    """

    name: str
    keys: tuple[str, ...]
    inputs: Mapping[Table, tuple[str, ...]]
    build: Callable[..., DataFrame]

    @property
    def needs(self) -> tuple[str, ...]:
        return tuple(table.name for table in self.inputs)


_ORDER_ITEM_COLUMNS = ("product_id", "quantity", "list_price", "discount")

CATEGORY_SALES = Report(
    "category_sales_analysis",
    keys=("category_name",),
    inputs={
        ORDER_ITEMS: _ORDER_ITEM_COLUMNS,
        PRODUCTS: ("product_id", "category_id", "list_price"),
        CATEGORIES: CATEGORIES.required,
    },
    build=category_sales,
)
CATEGORY_STOCKS = Report(
    "category_stocks_analysis",
    keys=("category_name",),
    inputs={
        STOCKS: STOCKS.required,
        PRODUCTS: ("product_id", "category_id"),
        CATEGORIES: CATEGORIES.required,
    },
    build=category_stocks,
)
PRODUCT_SALES = Report(
    "product_sales_analysis",
    keys=("product_id", "product_name"),
    inputs={
        ORDER_ITEMS: _ORDER_ITEM_COLUMNS,
        PRODUCTS: ("product_id", "product_name", "list_price"),
    },
    build=product_sales,
)
PRODUCT_STOCKS = Report(
    "product_stocks_analysis",
    keys=("product_id", "product_name"),
    inputs={STOCKS: STOCKS.required, PRODUCTS: ("product_id", "product_name")},
    build=product_stocks,
)

REPORTS = (CATEGORY_SALES, CATEGORY_STOCKS, PRODUCT_SALES, PRODUCT_STOCKS)
