"""Incremental aggregation of product sales from batches of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgate.functions.measures import (
    SALES_TOTALS_DDL,
    merged_sales_totals,
    sales_measures,
)
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.reports.definitions import aggregate_product_sales
from shelfgate.sources.batch_tables import BatchTable
from shelfgate.sources.retail import RetailData, Source


def merge_sales_delivery(
    spark: SparkSession, source: Source, output_dir: str, delivery: str
) -> DataFrame:
    """Merge a batch of order lines into stored product sales; return the report as of that batch.

    The source's order_items table is the batch; earlier batches are not re-read. The state holds
    exact sums and counts, so the report matches a full recompute. Each state is committed with
    `delivery` as its batch id, which makes replays idempotent.
    """
    data = RetailData(spark, source)
    path = f"{output_dir}/product_sales_totals"
    state_table = BatchTable(spark, path, f"product_id bigint, {SALES_TOTALS_DDL}")
    if delivery not in state_table.batches:
        batch_totals = aggregate_product_sales(data.lines()).join(
            data.catalogue(), "product_id"
        )
        combined = state_table.read_batches(*state_table.batches[-1:]).unionByName(
            batch_totals
        )
        state_table.add(
            combined.groupBy("product_id").agg(*merged_sales_totals()), delivery
        )
    report = state_table.read_batches(delivery).select("product_id", *sales_measures())
    return cast_decimals_to_double(report)
