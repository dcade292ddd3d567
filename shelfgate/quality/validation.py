"""Validate the raw exports without cleaning them.

Each job returns one row per rule and column with its violation count, even when that is zero,
and raises `MissingColumnsError` if a required column is missing. To fail on an invalid table,
call `verdict(...).raise_if_failed()`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgate import schema
from shelfgate.functions.measures import sales_totals
from shelfgate.operators import checks
from shelfgate.operators.acceptance import with_numbers
from shelfgate.schema import Table
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize


def build_validation_checks(table: Table) -> list[checks.Check]:
    rules = [checks.not_empty(), *map(checks.not_null, table.required)]
    if table.unique_id:
        rules.append(checks.unique(table.unique_id))
    if table.email:
        rules.append(checks.has_at_sign(table.email))
    return [*rules, *map(checks.in_range, table.ranges)]


def validate(data: RetailData, table: Table) -> DataFrame:
    """Count the violations of all of a table's rules in one pass."""
    df = with_numbers(data.raw(table), table, table.required)
    return checks.run_checks(df, build_validation_checks(table))


def verdict(data: RetailData, table: Table) -> checks.CheckReport:
    return checks.CheckReport(table.name, validate(data, table).collect())


def validate_and_aggregate_sales(
    data: RetailData,
) -> tuple[checks.CheckReport, DataFrame]:
    """Validate order items and aggregate sales per product in one scan of the largest table."""
    table = schema.ORDER_ITEMS
    rules = build_validation_checks(table)
    grouped_items = with_numbers(data.raw(table), table).groupBy("product_id")
    sales_df = materialize(
        grouped_items.agg(*sales_totals(), *checks.check_aggregates(rules))
    )
    return (
        checks.CheckReport(
            table.name, checks.merge_check_aggregates(sales_df, rules).collect()
        ),
        sales_df,
    )


def validate_brands(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the brands table is not empty and each brand has a name and a unique ID."""
    return validate(RetailData(spark, source), schema.BRANDS)


def validate_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the categories table is not empty and each category has a name and a unique ID."""
    return validate(RetailData(spark, source), schema.CATEGORIES)


def validate_products(spark: SparkSession, source: Source) -> DataFrame:
    """Check that every product has a name, a brand, a category and a unique ID."""
    return validate(RetailData(spark, source), schema.PRODUCTS)


def validate_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the stores table is not empty and each store has a name and a unique ID."""
    return validate(RetailData(spark, source), schema.STORES)


def validate_staffs(spark: SparkSession, source: Source) -> DataFrame:
    """Check that all staff have first and last names, an email containing `@` and a unique ID."""
    return validate(RetailData(spark, source), schema.STAFFS)


def validate_stocks(spark: SparkSession, source: Source) -> DataFrame:
    """Check that every stock row has a store, a product and a non-negative quantity."""
    return validate(RetailData(spark, source), schema.STOCKS)


def validate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Check that customers have first and last names, an email containing `@` and a unique ID."""
    return validate(RetailData(spark, source), schema.CUSTOMERS)


def validate_customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Check that every order has a customer, a status, a date and a unique ID."""
    return validate(RetailData(spark, source), schema.ORDERS)


def validate_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Check that order items are complete, with quantities, prices and discounts in range."""
    return validate(RetailData(spark, source), schema.ORDER_ITEMS)
