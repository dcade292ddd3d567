"""Year-over-year sales bridge (variance analysis)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, when, year

from shelfgate.functions.measures import (
    MONEY,
    line_amount,
    rounded_share,
    total,
    quantity_times_price,
)
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.schema import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize

_MEASURES = ("units", "gross", "sales")


def category_sales_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Split each category's yearly sales change into volume, price, discount and assortment effects.

    Products sold in only one of the two years count as new or lost sales. For the others, the
    volume effect is the change in units at the prior year's average price, the price effect is the
    rest of the change in gross sales, and the discount effect is the remainder. The five components
    reconcile exactly to the total change.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS, PRODUCTS, CATEGORIES])
    lines = data.dated_lines("order_day").withColumn("year", year("order_day"))
    yearly_totals = lines.groupBy("product_id", "year").agg(
        F.sum("quantity").alias("units"),
        F.sum(quantity_times_price(col("list_price"))).cast(MONEY).alias("gross"),
        F.sum(line_amount()).cast(MONEY).alias("sales"),
    )
    # Emit each year's totals twice: as the current year and as the next year's baseline.
    exploded = yearly_totals.withColumn(
        "sales_year", explode(array("year", col("year") + 1))
    )
    is_current_year = col("year") == col("sales_year")
    year_over_year = exploded.groupBy("product_id", "sales_year").agg(
        *(F.max(when(is_current_year, col(name))).alias(name) for name in _MEASURES),
        *(
            F.max(when(~is_current_year, col(name))).alias(f"old_{name}")
            for name in _MEASURES
        ),
    )
    units_delta, gross_delta, sales_delta = (
        col(name) - col(f"old_{name}") for name in _MEASURES
    )
    volume_effect = rounded_share(col("old_gross"), units_delta, col("old_units"))
    effects = {
        "previous_sales": col("old_sales"),
        "total_sales": col("sales"),
        "new_sales": when(isnull("old_sales"), col("sales")),
        "lost_sales": when(isnull("sales"), col("old_sales")),
        "volume_effect": volume_effect,
        "price_effect": gross_delta - volume_effect,
        "discount_effect": sales_delta - gross_delta,
    }
    by_category = data.with_product(year_over_year, "category_name").groupBy(
        "category_name", "sales_year"
    )
    bridge = materialize(
        by_category.agg(*(total(value).alias(name) for name, value in effects.items()))
    )
    first_year, year_after_last = bridge.agg(
        F.min("sales_year"), F.max("sales_year")
    ).first()
    return cast_decimals_to_double(
        bridge.where(~col("sales_year").isin(first_year, year_after_last))
    )
