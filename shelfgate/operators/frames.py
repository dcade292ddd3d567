"""Small DataFrame transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
)
from pyspark.sql.types import DecimalType

from shelfgate.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call this only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, for expensive expressions that a downstream filter references.

    Spark inlines a projected expression into every predicate that uses it. It cannot push a filter
    through a generator, so a one-row `stack` ensures each expression is evaluated only once.
    """
    if not columns:
        return df
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed = df.select(
        *passthrough_cols, stack(lit(1), *columns.values()).alias(*columns)
    )
    return computed.select(*dict.fromkeys([*df.columns, *columns]))


def repartition_by_key(
    df: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition by key into exactly `tasks` partitions; if None, leave it to Spark."""
    return df.repartition(tasks, *keys) if tasks else df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with nulls sorted first.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("latest")
    )
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key with their rank. Spark limits each task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, indexed from 1. Large counts are split across tasks."""
    starts = sequence(lit(1), col(count_col), lit(_COPIES_PER_CHUNK))
    chunks = df.where(col(count_col) > 0).withColumn("_start", explode(starts))
    end = least(col("_start") + (_COPIES_PER_CHUNK - 1), col(count_col))
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    return repartitioned.withColumn(index_col, explode(sequence("_start", end))).drop(
        "_start", count_col
    )


def compute_daily_levels(
    deltas: DataFrame, key: str, day_col: str, last_day: date
) -> DataFrame:
    """Return each measure's daily running total, from a key's first delta through `last_day`.

    Deltas are aggregated first, so the window processes at most one row per key and day.
    """
    measures = [name for name in deltas.columns if name not in (key, day_col)]
    per_day = deltas.where(col(day_col) <= last_day).groupBy(key, day_col)
    daily_net = per_day.agg(*(F.sum(name).alias(name) for name in measures))
    window = Window.partitionBy(key).orderBy(day_col)
    running_totals = daily_net.withColumns(
        {name: F.sum(name).over(window) for name in measures}
        | {"_until": coalesce(date_sub(lead(day_col).over(window), 1), lit(last_day))}
    )
    return running_totals.select(
        key, explode(sequence(day_col, "_until")).alias(day_col), *measures
    )
