"""Window functions for skewed keys that are too large for one task.

Rows are range-partitioned by key and sort order into evenly sized slices, so a hot key spans many
slices. Each slice evaluates its own window, then joins one carry-over row from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from shelfgate.functions.measures import zero_if_null
from shelfgate.sizes import is_small
from shelfgate.workspace import materialize

_SLICE = "_slice"
_WHOLE = "_whole"


@dataclass(frozen=True, eq=False)
class SlicedWindowFunction:
    """A window function split into three steps so it can be evaluated across slices.

    `over` applies the function, first to the rows of a slice and then to a key's slice summaries.
    `summarise` aggregates a slice to one value. `combine` merges the local and carry-over results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column, data_type: str = "bigint") -> SlicedWindowFunction:
    """Sum `value` over the key's preceding rows, returning 0 for the first row."""
    return SlicedWindowFunction(
        value,
        over=lambda col, window: zero_if_null(
            F.sum(col).over(_preceding_window(window))
        ).cast(data_type),
        summarise=lambda col, sort_key: F.sum(col),
        combine=lambda local, carry_over: (local + zero_if_null(carry_over)).cast(
            data_type
        ),
    )


def sum_over_key(value: Column) -> SlicedWindowFunction:
    """Sum `value` over all rows with the same key."""
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        value,
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*unbounded)),
        summarise=lambda col, sort_key: F.sum(col),
        combine=lambda local, carry_over: coalesce(carry_over, local),
    )


def previous_value(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value among the key's preceding rows."""
    return SlicedWindowFunction(
        value,
        over=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_window(window)
        ),
        summarise=lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        combine=coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Return `value` from the key's next row, or null for its last. `value` must not be null."""
    return SlicedWindowFunction(
        value,
        over=lambda col, window: lead(col).over(window),
        summarise=min_by,
        combine=coalesce,
    )


@dataclass(frozen=True, eq=False)
class OrderedPartitions:
    """Rows prepared for per-key windows in ascending order. Created by `partition_and_order`."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE, _WHOLE)

    def where(self, condition: Column) -> OrderedPartitions:
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **window_funcs: SlicedWindowFunction) -> OrderedPartitions:
        """Add one column per window function."""
        slice_cols = [_SLICE] if _SLICE in self.frame.columns else []
        window = Window.partitionBy(*self.keys, *slice_cols).orderBy(*self.order)
        local_cols = {
            name: func.over(func.value, window) for name, func in window_funcs.items()
        }
        windowed_df = self.frame.withColumns(local_cols)
        if not slice_cols:
            return replace(self, frame=windowed_df)
        # Only a slice's first and last keys can span slices, so at most two rows each are broadcast.
        joined_df = windowed_df.join(
            broadcast(self._carried(window_funcs)), [*self.keys, _SLICE], "left"
        )
        combined_cols = {
            name: func.combine(F.col(name), F.col(f"_{name}"))
            for name, func in window_funcs.items()
        }
        return replace(
            self,
            frame=joined_df.withColumns(combined_cols).select(*windowed_df.columns),
        )

    def _carried(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        sort_key = struct(*self.order)
        summary_df = self.frame.groupBy(*self.keys, _SLICE).agg(
            *(
                func.summarise(func.value, sort_key).alias(name)
                for name, func in window_funcs.items()
            )
        )
        key_window = Window.partitionBy(*self.keys)
        carry_over_cols = (
            func.over(F.col(name), key_window.orderBy(_SLICE)).alias(f"_{name}")
            for name, func in window_funcs.items()
        )
        slice_count = count("*").over(key_window).alias("_spans")
        return summary_df.select(
            *self.keys, _SLICE, *carry_over_cols, slice_count
        ).where(F.col("_spans") > 1)


def partition_and_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedPartitions:
    """Partition and order rows for windowing. Keys must be non-null; no keys means a global window."""
    if keys and is_small(df):
        return OrderedPartitions(df, keys, order_by)
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    if not keys:
        sliced_df = sliced_df.withColumn(_WHOLE, lit(True))
        keys = [_WHOLE]
    # Range boundaries are sampled, so materialize the result to keep them stable.
    return OrderedPartitions(materialize(sliced_df), keys, order_by)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
