"""Sales cube by brand, category and model year, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lag, row_number

from shelfgate.functions.measures import merged_sales_totals, safe_divide, sales_totals
from shelfgate.operators.checks import any_of
from shelfgate.schema import BRANDS, CATEGORIES, ORDER_ITEMS, PRODUCTS
from shelfgate.sources.retail import RetailData, Source

# The bit each dimension sets in the grouping ID (rolled_up) when it is not grouped by.
_GROUPING_BITS = {"brand_name": 4, "category_name": 2, "model_year": 1}
_GRAND_TOTAL_GROUPING_ID = sum(_GROUPING_BITS.values())
# Every subset of the dimensions is a prefix of one of these sort orders.
_SORT_ORDERS = (
    ("brand_name", "category_name", "model_year"),
    ("category_name", "model_year"),
    ("model_year", "brand_name"),
)


def brand_category_sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales and exact order counts for all eight grouping sets of brand, category and year.

    A cube with a distinct count would shuffle every line eight times. Instead, one row per order
    is flagged in each group the order appears in. The flags are additive, so the cube only needs
    the totals pre-aggregated at the finest grain.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, PRODUCTS, BRANDS, CATEGORIES])
    enriched_lines = data.with_product(data.lines(), *_GROUPING_BITS)
    # Pre-aggregation caps an order's rows at the size of the report, however many lines it has.
    per_order = enriched_lines.groupBy("order_id", *_GROUPING_BITS).agg(*sales_totals())

    flags = {
        f"orders_{grouping_id}": flag
        for grouping_id, flag in sorted(_first_in_group_flags().items())
    }
    grouped = per_order.withColumns(flags).groupBy(*_GROUPING_BITS)
    base_totals = grouped.agg(
        *merged_sales_totals(), *(count_if(name).alias(name) for name in flags)
    )
    cube = base_totals.cube(*_GROUPING_BITS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *merged_sales_totals(),
        array(*map(F.sum, flags)).alias("orders"),
    )
    return cube.select(
        "rolled_up",
        *_GROUPING_BITS,
        "total_quantity",
        col("total_sales").cast("double"),
        safe_divide("discount_sum", "discount_count").alias("avg_discount"),
        get("orders", "rolled_up").alias("order_count"),
    )


def _first_in_group_flags() -> dict[int, Column]:
    """Map each grouping ID to a flag marking an order's first row in each group."""
    flags = {}
    for sort_order in _SORT_ORDERS:
        window = Window.partitionBy("order_id").orderBy(*sort_order)
        grouping_id = _GRAND_TOTAL_GROUPING_ID
        boundaries = [row_number().over(window) == 1]
        flags.setdefault(grouping_id, boundaries[0])
        for name in sort_order:
            grouping_id -= _GROUPING_BITS[name]
            boundaries.append(~lag(name).over(window).eqNullSafe(col(name)))
            flags[grouping_id] = any_of(boundaries)
    return flags
