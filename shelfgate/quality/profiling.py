"""Column statistics for the export tables, before and after cleaning.

Both jobs compute value counts per column first, so each distinct value is evaluated only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    length,
    lit,
    stack,
    struct,
    when,
)

from shelfgate import sizes
from shelfgate.functions.measures import total
from shelfgate.functions.text import strip
from shelfgate.functions.values import clip
from shelfgate.operators.frames import compute_once, union_all
from shelfgate.operators.grouping import aggregate_by_key
from shelfgate.quality.cleaners import CLEANERS, Cleaner
from shelfgate.schema import EXPORTS, Table
from shelfgate.session import run_concurrently, create_small_df
from shelfgate.sources.retail import RetailData, Source

TableColumns = Sequence[tuple[Table, str]]


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column: null, blank and distinct counts, max length and most frequent value.

    Values are compared as raw strings. Frequency ties resolve to the smallest value.
    """
    columns = [(table, name) for table in EXPORTS for name in table.columns]
    value, row_count = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("fewer"), value))
    )
    profile_df = (
        union_all(_count_values(RetailData(spark, source), columns).values())
        .groupBy("column_no")
        .agg(
            total(row_count).alias("row_count"),
            total(when(value.isNull(), row_count)).alias("null_count"),
            total(when(strip(value) == "", row_count)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["fewer"]).alias("top_count"),
        )
    )
    count_columns = [name for name in profile_df.columns if name.endswith("_count")]
    return _attach_column_names(profile_df, columns).fillna(0, subset=count_columns)


def cleaning_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values per column that cleaning would change or nullify, without writing output.

    A number or date counts as changed only if it is clipped, not if it is just reformatted.
    """
    columns = [
        (table, name) for table, cleaner in CLEANERS.items() for name in cleaner.steps
    ]
    cleaned_df = union_all(
        compute_once(
            counts_df.dropna(),
            {"treated": _pair_raw_and_cleaned(CLEANERS[table], columns)},
        )
        for table, counts_df in _count_values(
            RetailData(spark, source), columns
        ).items()
    )
    before = col("treated.before")
    after = col("treated.after")
    row_count = col("rows")
    value_stats_df = cleaned_df.groupBy("column_no", after.alias("after")).agg(
        total(when(after.isNull(), row_count)).alias("nulled_rows"),
        total(when(before != after, row_count)).alias("changed_rows"),
        count("*").alias("spellings"),
    )
    impact_df = value_stats_df.groupBy("column_no").agg(
        F.sum("nulled_rows").alias("nulled_rows"),
        F.sum("changed_rows").alias("changed_rows"),
        F.sum("spellings").alias("distinct_before"),
        count("after").alias("distinct_after"),
    )
    return _attach_column_names(impact_df, columns).fillna(0)


def _pair_raw_and_cleaned(cleaner: Cleaner, columns: TableColumns) -> Column:
    """Build a struct of each value before and after cleaning. `before` is null if not comparable."""
    value, cases = col("value"), []
    for name, step in cleaner.steps.items():
        before = value if cleaner.stays_text(name) else lit(None)
        after = step(value)
        if name in cleaner.clipped:
            before = after
            after = clip(after, *cleaner.clipped[name])
        pair = struct(
            before.cast("string").alias("before"), after.cast("string").alias("after")
        )
        cases.append(
            when(col("column_no") == columns.index((cleaner.table, name)), pair)
        )
    return coalesce(*cases)


def _count_values(data: RetailData, columns: TableColumns) -> dict[Table, DataFrame]:
    """Count rows per value. Columns are identified by list index to reduce shuffle size."""
    column_indexes = {}
    for index, (table, name) in enumerate(columns):
        column_indexes.setdefault(table, {})[name] = index
    data.require(dict.fromkeys(column_indexes, ()))
    actions = (
        partial(_count_table_values, data.raw(table, needs=()), column_indexes[table])
        for table in column_indexes
    )
    return dict(zip(column_indexes, run_concurrently(data.spark, actions)))


def _count_table_values(rows: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """Count values, pre-aggregating low-cardinality columns and repartitioning the rest by value.

    Cardinality estimates only select the aggregation strategy; all counts are exact.
    """
    keys = ["column_no", "value"]

    def unpivot(names: Sequence[str]) -> DataFrame:
        stack_args = (
            x for name in names for x in (lit(numbers[name]), col(name).cast("string"))
        )
        return rows.select(stack(lit(len(names)), *stack_args).alias(*keys))

    def count_by_value(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(count("*").alias("rows"))

    if sizes.is_small(rows):
        return count_by_value(unpivot(list(numbers)))
    cardinalities = dict(
        zip(numbers, rows.agg(*map(approx_count_distinct, numbers)).first())
    )
    low_cardinality = [
        name
        for name in numbers
        if cardinalities[name] * len(numbers) <= sizes.ROWS_PER_TASK
    ]
    count_dfs = [count_by_value(unpivot(low_cardinality))] if low_cardinality else []
    if high_cardinality := [name for name in numbers if name not in low_cardinality]:
        num_tasks = sizes.estimate_tasks_for_rows(
            rows, sum(cardinalities[name] for name in high_cardinality)
        )
        count_dfs.append(
            aggregate_by_key(
                unpivot(high_cardinality), keys, count_by_value, tasks=num_tasks
            )
        )
    return union_all(count_dfs)


def _attach_column_names(stats_df: DataFrame, columns: TableColumns) -> DataFrame:
    """Replace column indexes with table and column names, including columns of empty tables."""
    labels_df = create_small_df(
        stats_df.sparkSession,
        ((index, table.name, name) for index, (table, name) in enumerate(columns)),
        "column_no int, table_name string, column_name string",
    )
    return labels_df.join(stats_df, "column_no", "left").drop("column_no")
