"""High-cardinality aggregations with bounded task sizes.

Spark sizes tasks by compressed bytes, but holds every group of a task in memory, where narrow rows
take ten to twenty times as much space. Partial aggregation saves nothing when keys rarely repeat,
so rows are repartitioned first, with the task count derived from the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfgate.operators.joins import compute_hot_key_salts
from shelfgate.sizes import is_scan, is_small, estimate_task_count
from shelfgate.workspace import materialize

Aggregator = Callable[[DataFrame], DataFrame]


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregator,
    *,
    fold_hot: Aggregator | None = None,
    keys_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return `aggregate(df)`. The aggregation must never combine rows with different `keys`.

    Hot keys skip the repartition, since each would fill a task: their rows are aggregated from
    their input partitions, by `fold_hot` if given. Row counts and hot keys are taken from
    `keys_like`, the stored table that `df` derives from. Without one, a `df` that requires a join
    or an aggregation is materialized first to avoid recomputing it.
    """
    if is_small(df):
        return aggregate(df)
    if keys_like is None or not is_scan(keys_like):
        df = keys_like = df if is_scan(df) else materialize(df)
    tasks = tasks or estimate_task_count(keys_like)
    hot_keys = compute_hot_key_salts(keys_like, keys, tasks)
    if not hot_keys:
        return aggregate(df.repartition(tasks, *keys))
    is_hot = xxhash64(*keys).isin(*hot_keys)
    non_hot_result = aggregate(df.where(~is_hot).repartition(tasks, *keys))
    return non_hot_result.unionByName((fold_hot or aggregate)(df.where(is_hot)))
