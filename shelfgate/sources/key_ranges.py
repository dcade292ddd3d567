"""Look up a sparse set of keys in a large materialized table without a full scan.

Files are sorted by key and written with small pages, so each page covers a narrow key range.
Parquet keeps min/max statistics per page and skips pages that cannot match a range filter.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfgate.operators.joins import join_dimension
from shelfgate.sizes import fits_broadcast
from shelfgate.workspace import materialize

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Limits on the filter size. Exceeding them makes it less selective but never drops matching rows.
_MOST_KEYS, _MOST_RANGES = 5_000, 128


def materialize_by_key(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` in small pages sorted by key, for pruning with `build_key_range_filter`."""
    return materialize(df.sortWithinPartitions(key), **SMALL_PAGE_OPTIONS)


def join_with_key_pruning(df: DataFrame, table: DataFrame, join_key: str) -> DataFrame:
    """Join `df` to a table from `materialize_by_key`, pruning it if too large to broadcast."""
    if not fits_broadcast(table):
        df = materialize(df)
        table = table.where(build_key_range_filter(df, join_key))
    return join_dimension(df, table, join_key)


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range filter that covers all integer keys in `df` and excludes the widest gaps."""
    keys = sorted(
        row[0] for row in df.select(key).dropna().distinct().take(_MOST_KEYS + 1)
    )
    if len(keys) > _MOST_KEYS:
        return col(key).between(*df.agg(F.min(key), F.max(key)).first())
    if not keys:
        return lit(False)
    gaps = {
        i: high - low
        for i, (low, high) in enumerate(pairwise(keys), 1)
        if high > low + 1
    }
    split_points = sorted(sorted(gaps, key=gaps.get, reverse=True)[: _MOST_RANGES - 1])
    index_ranges = pairwise([0, *split_points, len(keys)])
    return _in_any_range(
        [col(key).between(keys[start], keys[stop - 1]) for start, stop in index_ranges]
    )


def _in_any_range(ranges: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to limit the planner's recursion depth."""
    mid = len(ranges) // 2
    return (
        _in_any_range(ranges[:mid]) | _in_any_range(ranges[mid:]) if mid else ranges[0]
    )
