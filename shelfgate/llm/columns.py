"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    stack,
    transform,
    when,
)

from shelfgate.functions.names import named, unused_column_name


def sanitize_text(name: str) -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting existing columns with the same names.

    The single-row `stack` prevents Spark from inlining the struct expression in downstream filters.
    """
    temp_col = unused_column_name(df, "_fields")
    struct_df = df.select("*", stack(lit(1), struct).alias(temp_col))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` uses it repeatedly or inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan with `combine`, in O(n log n) by doubling the stride."""

    def scan_step(totals: Column, stride: Column) -> Column:
        def combine_at(total: Column, index: Column) -> Column:
            return when(index < stride, total).otherwise(
                combine(totals[index - stride], total)
            )

        return transform(totals, combine_at)

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, items, scan_step)

    return let(values, scan)
