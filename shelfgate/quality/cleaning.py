"""Jobs that clean the exports and publish those that pass their checks.

A passing table overwrites `cleaned/<table>.csv` in the output folder, which other jobs can use as
input. The output has every source column, declared or not, in the original order. A failing table
leaves its previous output unchanged, and the failed checks are logged. Either way, the single-table
jobs return the declared columns of every cleaned row, plus a `published` flag.

Customers and stocks must have no nulls in declared columns or, with `all_columns`, in any column.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfgate import schema
from shelfgate.operators.checks import CheckReport
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.quality.cleaners import CLEANERS
from shelfgate.schema import Table
from shelfgate.session import run_concurrently, create_small_df
from shelfgate.sources.csv_files import publish_csv
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def clean_and_store(
    data: RetailData, table: Table, folder: str, all_columns: bool = False
) -> tuple[DataFrame, CheckReport]:
    """Clean one table and publish it if it passes; return the cleaned rows and the check report."""
    cleaner = CLEANERS[table]
    raw_df = data.delivered(
        table, needs=dict.fromkeys([*cleaner.not_null, *cleaner.steps])
    )
    cleaned_df = cleaner.clean(raw_df)
    report = cleaner.check(raw_df if all_columns else raw_df.drop(schema.UNDECLARED))
    if report.passed:
        publish_csv(
            data.as_delivered(table, cleaned_df), f"{folder}/cleaned/{table.name}.csv"
        )
    else:
        log.warning("%s is not stored: it breaks %s", table.name, report.broken_rules)
    return cleaned_df.drop(schema.UNDECLARED), report


def clean_all_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Clean all nine exports, publish those that pass, and count violations per table and rule.

    Tables are independent: if one cannot be read, the others finish before the error is raised.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    tasks = (
        partial(clean_and_store, data, table, folder, all_columns) for table in CLEANERS
    )
    task_results = run_concurrently(spark, tasks)
    return create_small_df(
        spark,
        (
            (
                report.table_name,
                result.rule,
                result.violations,
                report.row_count,
                report.passed,
            )
            for _, report in task_results
            for result in report.results
        ),
        "table_name string, rule string, violations bigint, row_count bigint, published boolean",
    )


def _run_cleaning_job(
    table: Table,
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    all_columns: bool = False,
) -> DataFrame:
    data = RetailData(spark, source)
    cleaned_df, report = clean_and_store(
        data, table, resolve_output_folder(spark, output_dir), all_columns
    )
    return cast_decimals_to_double(cleaned_df).withColumn(
        "published", lit(report.passed)
    )


def clean_brands(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Trim and title-case brand names; publish if there are no nulls or duplicate ids."""
    return _run_cleaning_job(schema.BRANDS, spark, source, output_dir)


def clean_categories(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Trim and title-case category names; publish if there are no nulls or duplicate ids."""
    return _run_cleaning_job(schema.CATEGORIES, spark, source, output_dir)


def clean_products(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Normalize names and parse prices and years; publish if ids are unique and prices positive."""
    return _run_cleaning_job(schema.PRODUCTS, spark, source, output_dir)


def clean_stores(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Normalize store names, addresses and contact details; publish if ids and names are valid."""
    return _run_cleaning_job(schema.STORES, spark, source, output_dir)


def clean_staffs(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Normalize staff names and emails; publish if ids and cleaned emails are unique."""
    return _run_cleaning_job(schema.STAFFS, spark, source, output_dir)


def clean_stocks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Parse stock quantities as numbers; publish if none is null or negative."""
    return _run_cleaning_job(schema.STOCKS, spark, source, output_dir, all_columns)


def clean_customers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Normalize customer names and emails; publish if there are no nulls or duplicate ids."""
    return _run_cleaning_job(schema.CUSTOMERS, spark, source, output_dir, all_columns)


def clean_customer_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse order dates as timestamps and upper-case the status; publish if ids are valid."""
    return _run_cleaning_job(schema.ORDERS, spark, source, output_dir)


def clean_order_items(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse numbers and clip discounts to 0..1; publish if quantities and prices are positive."""
    return _run_cleaning_job(schema.ORDER_ITEMS, spark, source, output_dir)
