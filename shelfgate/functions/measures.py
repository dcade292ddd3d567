"""Exact sales arithmetic. Decimal sums are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, lit, pmod, try_divide

# Precision is low enough that Spark keeps scale 8 when sums are added or converted to percentages.
MONEY = "decimal(34,8)"

# Sales totals are additive, so they are pre-aggregated and carried through joins and state.
SALES_TOTALS_DDL = (
    "total_quantity bigint, total_sales decimal(38,8), "
    "discount_sum decimal(24,4), discount_count bigint"
)
_SALES_TOTAL_COLUMNS = (
    "total_quantity",
    "total_sales",
    "discount_sum",
    "discount_count",
)


def quantity_times_price(price: Column) -> Column:
    """Multiply a row's quantity by a price using exact decimal arithmetic."""
    return col("quantity").cast("decimal(8,0)") * price


def line_amount() -> Column:
    """Return an order line's net amount: quantity times the line's list price, after discount."""
    return quantity_times_price(col("list_price")) * (1 - col("discount"))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [total(name).alias(name) for name in names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_mean(sum_col: str, count_col: str) -> Column:
    """Divide a sum by a count and round half to even to two decimal places.

    The cast gives the quotient a scale of 18, enough to distinguish exact ties from near ties.
    """
    return bround(try_divide(col(sum_col).cast("decimal(24,4)"), col(count_col)), 2)


def rounded_share(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Prorate a scale-4 amount by `numerator / denominator`, rounding half to even to two places.

    Uses integer division so that ties are detected exactly, even for large values.
    """
    integer_type = "decimal(38,0)"
    scaled = (
        (amount.cast("decimal(30,4)") * 10_000).cast(integer_type) * numerator
    ).cast(integer_type)
    divisor = (denominator * 100).cast(integer_type)
    remainder = pmod(scaled, divisor)
    cents = ((scaled - remainder) / divisor).cast("decimal(28,0)")
    round_up = 2 * remainder + pmod(cents, lit(2)) > divisor
    return ((cents + round_up.cast("int")) / 100).cast(MONEY)


def sales_totals() -> list[Column]:
    """Aggregate parsed order lines into sales totals."""
    return [
        total("quantity").alias("total_quantity"),
        total(line_amount()).alias("total_sales"),
        total("discount").alias("discount_sum"),
        count("discount").alias("discount_count"),
    ]


def merged_sales_totals() -> list[Column]:
    """Roll up sales totals to a coarser grain."""
    return sum_columns(*_SALES_TOTAL_COLUMNS)


def sales_measures() -> list[Column]:
    """Derive the three sales report measures from sales totals."""
    return [
        col("total_quantity"),
        bround("total_sales", 2).alias("total_sales"),
        rounded_mean("discount_sum", "discount_count").alias("avg_discount"),
    ]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
