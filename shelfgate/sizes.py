"""DataFrame input size estimates, used to tune query plans without affecting results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from shelfgate.functions.names import named
from shelfgate.session import get_shuffle_partitions

Result = TypeVar("Result")

ROWS_PER_TASK = 500_000
# Spark buffers a shuffle in memory above this many partitions, so tasks grow to
# `_MOST_TASK_GROWTH` times their target size before the task count exceeds this limit.
_MOST_UNBUFFERED_TASKS, _MOST_TASK_GROWTH = 200, 4
# Maximum decoded table size, as a multiple of the broadcast threshold.
_MAX_EXPANSION_FACTOR = 8
_SOURCE_NODES = {
    "Relation",
    "RelationV2",
    "HiveTableRelation",
    "LocalRelation",
    "LogicalRDD",
    "Range",
}
_SCAN_NODES = {*_SOURCE_NODES, "Project", "Filter", "Generate", "Union", "Sample"}
_MAX_CACHE_ENTRIES = 4_096
_table_stats_cache: dict[Hashable, object] = {}


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's input files fit within Spark's broadcast threshold.

    Uses the stored size of all inputs, because Spark's estimate after a projection or aggregation
    can be far too low. At this size, key skew cannot cause straggler tasks.
    """
    return sum(
        map(_get_stored_bytes, _get_plan_leaves(df))
    ) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's inputs are small enough to broadcast, both stored and decoded.

    A few megabytes of Parquet can expand to gigabytes of repeated text, so small files are scanned
    once per table to measure their decoded size.
    """
    if not is_small(df):
        return False
    decoded_bytes = sum(
        _measure_decoded_bytes(df, leaf) for leaf in _get_plan_leaves(df)
    )
    return decoded_bytes <= _MAX_EXPANSION_FACTOR * _get_broadcast_threshold(df)


def is_scan(df: DataFrame) -> bool:
    """Return whether the plan is a plain scan, with no join, aggregation or Python worker."""
    plan = df._jdf.queryExecution().optimizedPlan().treeString()
    return set(re.findall(r"(?:\A|[+:]- )(\w+)", plan)) <= _SCAN_NODES


def estimate_task_count(df: DataFrame, growth: float = 1) -> int | None:
    """Return the task count when each input row yields `growth` rows, or None for small inputs."""
    return None if is_small(df) else estimate_tasks_for_rows(df, df.count() * growth)


def estimate_tasks_for_rows(df: DataFrame, row_count: float) -> int:
    """Estimate the tasks needed to fit `row_count` rows in memory and keep the cluster busy."""
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    target_tasks = row_count / ROWS_PER_TASK
    return math.ceil(
        max(
            parallelism,
            min(target_tasks, _MOST_UNBUFFERED_TASKS),
            target_tasks / _MOST_TASK_GROWTH,
        )
    )


def memoize_per_table(
    df: DataFrame, stat_key: Hashable, compute: Callable[[], Result]
) -> Result:
    """Return `compute()`, cached by `stat_key`, query plan and input files if `df` reads files."""
    files = df.inputFiles()
    if not files:
        return compute()
    stored_bytes = sum(map(_get_stored_bytes, _get_plan_leaves(df)))
    cache_key = stat_key, df.semanticHash(), hash(frozenset(files)), stored_bytes
    if (result := _table_stats_cache.get(cache_key)) is None:
        if len(_table_stats_cache) >= _MAX_CACHE_ENTRIES:
            _table_stats_cache.clear()
        result = _table_stats_cache[cache_key] = compute()
    return result


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _get_stored_bytes(leaf) -> int:
    return int(str(leaf.computeStats().sizeInBytes()))


def _measure_decoded_bytes(df: DataFrame, leaf) -> int:
    if leaf.nodeName() != "LogicalRelation":
        return _get_stored_bytes(leaf)
    spark = df.sparkSession
    table_df = DataFrame(
        spark._jsparkSession.baseRelationToDataFrame(leaf.relation()), spark
    )

    def sum_row_bytes() -> int:
        row_bytes = sum(map(_estimate_value_bytes, table_df.schema), lit(8))
        return table_df.coalesce(1).select(F.sum(row_bytes)).collect()[0][0] or 0

    return memoize_per_table(table_df, "decoded bytes", sum_row_bytes)


def _estimate_value_bytes(field: StructField) -> Column:
    value = named(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(8)
    return coalesce(octet_length(value), lit(0)).cast("bigint") + 8
