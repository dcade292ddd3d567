"""Denormalized order line fact table for ad hoc analysis."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring

from shelfgate.functions.measures import line_amount
from shelfgate.functions.text import clean_name
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import (
    BRANDS,
    CATEGORIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Table,
)
from shelfgate.session import half_sized_tasks
from shelfgate.sizes import fits_broadcast
from shelfgate.sources.retail import RetailData, Source
from shelfgate.storage import WorkFolder, replacing
from shelfgate.workspace import resolve_output_folder, publish_partition

UNDATED = "undated"
# Each entry is (name column, lookup table, referencing table).
_NAME_LOOKUPS = (
    ("store_name", STORES, ORDERS),
    ("brand_name", BRANDS, PRODUCTS),
    ("category_name", CATEGORIES, PRODUCTS),
)


def sales_fact_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write accepted lines with their order, product, brand, category and store, partitioned by month.

    Unmatched lookups are null, and lines without a date go to the `undated` partition. Passing
    `months`, such as `2024-03`, overwrites only those partitions and leaves the rest untouched.
    """
    if invalid_months := [
        month for month in months if not re.fullmatch(rf"\d{{4}}-\d\d|{UNDATED}", month)
    ]:
        raise ValueError(
            f"months are written YYYY-MM or {UNDATED}, not {invalid_months}"
        )
    tables = [ORDER_ITEMS, ORDERS, PRODUCTS, BRANDS, CATEGORIES, STORES]
    facts = _build_facts(RetailData(spark, source, reads=tables), months)
    path = f"{resolve_output_folder(spark, output_dir)}/sales_facts.parquet"
    if months:
        staging_folder = WorkFolder(spark, f"{path}/_staging")
        _write_facts(facts, staging_folder.path)
        for partition in (f"order_month={month}" for month in set(months)):
            publish_partition(
                f"{staging_folder.path}/{partition}",
                f"{path}/{partition}",
                facts.drop("order_month"),
            )
        staging_folder.remove()
    else:
        with replacing(spark, path) as staging_path:
            _write_facts(facts, staging_path)
    return cast_decimals_to_double(
        spark.read.schema(facts.schema).parquet(path).drop("order_month")
    )


def _write_facts(facts: DataFrame, folder: str) -> None:
    # Spark sizes tasks by shuffle bytes, which exclude the name columns joined and sorted afterwards.
    with half_sized_tasks(facts.sparkSession):
        facts.write.partitionBy("order_month").parquet(folder)


def _build_facts(data: RetailData, months: Sequence[str]) -> DataFrame:
    """Join lines to orders and products, filter to `months` if given, and rebalance by month.

    Name lookups small enough to broadcast are joined last, so only their IDs are shuffled. Larger
    lookups are joined to the orders or products first, which avoids an extra shuffle of the lines.
    """

    def read_with_clean_name(table: Table, name_column: str) -> DataFrame:
        return data.accepted(table).withColumn(
            name_column, clean_name(col(name_column))
        )

    def left_join(
        df: DataFrame, source_table: Table, dimension: DataFrame, key: str
    ) -> DataFrame:
        return join_dimension(
            df, dimension, key, "left", keys_like=data.unjudged(source_table)
        )

    orders = data.accepted(ORDERS).withColumn(
        "order_day", col("order_date").cast("date")
    )
    products = read_with_clean_name(PRODUCTS, "product_name")
    dimensions = {
        ORDERS: orders.select("order_id", "order_day", "customer_id", "store_id"),
        PRODUCTS: products.select(
            "product_id", "product_name", "brand_id", "category_id"
        ),
    }
    broadcast_lookups = {}
    for name_column, lookup_table, source_table in _NAME_LOOKUPS:
        key = lookup_table.unique_id
        lookup = read_with_clean_name(lookup_table, name_column).select(
            key, name_column
        )
        if fits_broadcast(lookup):
            broadcast_lookups[key] = lookup
        else:
            dimensions[source_table] = left_join(
                dimensions[source_table], source_table, lookup, key
            )

    month = coalesce(substring(col("order_day").cast("string"), 1, 7), lit(UNDATED))
    lines = left_join(data.lines(), ORDER_ITEMS, dimensions[ORDERS], "order_id")
    lines = lines.where(month.isin(*months)) if months else lines
    lines = left_join(lines, ORDER_ITEMS, dimensions[PRODUCTS], "product_id")
    # Rebalance to keep the file count per month low and split skewed months across tasks.
    lines = lines.withColumn("order_month", month).hint("rebalance", "order_month")
    for key, lookup in broadcast_lookups.items():
        lines = join_dimension(lines, lookup, key, "left")
    return lines.select(
        *("order_id", "item_id", "product_id", "order_day", "customer_id", "store_id"),
        *("product_name", "brand_name", "category_name", "store_name", "quantity"),
        line_amount().alias("sale_amount"),
        "order_month",
    )
