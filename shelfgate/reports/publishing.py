"""Publish each standard report as CSV, in an output subfolder named after the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgate.operators.acceptance import with_numbers
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.reports.definitions import (
    CATEGORY_SALES,
    CATEGORY_STOCKS,
    PRODUCT_SALES,
    PRODUCT_STOCKS,
    Report,
    aggregate_product_sales,
)
from shelfgate.schema import ORDER_ITEMS, STOCKS
from shelfgate.sources.csv_files import publish_csv, read_published_csv
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import resolve_output_folder


def write_report(
    report: Report, inputs: Sequence[DataFrame], folder: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Build a report from its inputs, overwrite its files, and read the result back."""
    report_df = report.build(*inputs, scope=scope).orderBy(*scope, *report.keys)
    publish_csv(report_df, f"{folder}/{report.name}")
    return read_report(report_df.sparkSession, report, folder, report_df.schema)


def read_report(
    spark: SparkSession, report: Report, folder: str, schema: StructType | str
) -> DataFrame:
    report_df = read_published_csv(spark, f"{folder}/{report.name}", schema)
    # Name columns in a report are never null, so a null read from CSV was an empty string.
    return cast_decimals_to_double(report_df.fillna("", subset=list(report.keys)))


def publish_report(
    report: Report,
    data: RetailData,
    output_dir: str | None,
    sales_df: DataFrame | None = None,
) -> DataFrame:
    """Publish a report from the raw tables. Any `MissingColumnsError` is raised before writing.

    Pass precomputed per-product sales as `sales_df` to avoid an extra scan.
    """
    data.require(report.inputs)
    fact_df, *dimension_dfs = (data.raw(table, needs=()) for table in report.inputs)
    if STOCKS in report.inputs:
        fact_df = with_numbers(fact_df, STOCKS)
    else:
        fact_df = (
            aggregate_product_sales(with_numbers(fact_df, ORDER_ITEMS))
            if sales_df is None
            else sales_df
        )
    return write_report(
        report, [fact_df, *dimension_dfs], resolve_output_folder(data.spark, output_dir)
    )


def category_sales_analysis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish units sold, revenue after discount and mean discount per category."""
    return publish_report(CATEGORY_SALES, RetailData(spark, source), output_dir)


def category_stocks_analysis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish units on hand, store coverage and distinct products per category."""
    return publish_report(CATEGORY_STOCKS, RetailData(spark, source), output_dir)


def product_sales_analysis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish units sold, revenue after discount and mean discount per product."""
    return publish_report(PRODUCT_SALES, RetailData(spark, source), output_dir)


def product_stocks_analysis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish units on hand, store coverage and mean stock per store for each product."""
    return publish_report(PRODUCT_STOCKS, RetailData(spark, source), output_dir)
