"""Skew-aware joins that salt hot keys to spread their rows across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here
one side has almost always just been aggregated by the join key, so the salting is explicit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfgate.functions.names import named, unused_column_name
from shelfgate.operators.frames import repartition_by_key
from shelfgate.session import get_shuffle_partitions
from shelfgate.sizes import fits_broadcast, is_scan, is_small, memoize_per_table
from shelfgate.workspace import materialize

_SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so balancing the load takes several salts per task's worth of rows.
_SALTS_PER_TASK = 8


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a dimension with few rows per key.

    `how` is inner, left, left_semi or left_anti. The dimension is broadcast if its decoded size is
    verified to be small. Otherwise this uses a sort-merge join, which can spill, and detects hot
    keys in `keys_like`, the stored table that `df` derives from. Without one, a `df` that requires
    a join or an aggregation is materialized first to avoid recomputing it. `tasks` sets the
    partition count of the sort-merge join; by default Spark chooses it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), keys, how)
    dimension = dimension.hint("merge")
    if is_small(df):
        return df.join(dimension, keys, how)
    if keys_like is None or not is_scan(keys_like):
        df = keys_like = df if is_scan(df) else materialize(df)
    salt_counts = compute_hot_key_salts(keys_like, keys, tasks)
    if not salt_counts:
        return repartition_by_key(df, tasks, keys).join(
            repartition_by_key(dimension, tasks, keys), keys, how
        )
    # Equal keys must hash identically on both sides, even if one side uses a wider type.
    key_hash = xxhash64(
        *(col(name).try_cast(keys_like.schema[name].dataType) for name in keys)
    )
    salt_map = expr(
        f"map({', '.join(f'{hashed}L, {count}' for hashed, count in salt_counts.items())})"
    )
    return salted_join(
        df,
        dimension,
        keys,
        when(key_hash.isin(*salt_counts), salt_map[key_hash]),
        how,
        tasks,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_salts: Column,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join with each key's left rows split over `num_salts` salts and right rows copied to each.

    `num_salts` must depend only on the key; null means one. The salt is derived from a row's values
    and partition id, so it also spreads identical rows and, unlike a random salt, is deterministic
    across task retries.
    """
    num_salts = coalesce(num_salts, lit(1))
    salt_col = unused_column_name(left, "_salt")
    hashable_cols = (
        named(name)
        for name, dtype in left.dtypes
        if "map<" not in dtype and dtype != "variant"
    )
    left_salt = pmod(F.hash(*hashable_cols, spark_partition_id()), num_salts)
    right_salts = explode(sequence(lit(0), num_salts - 1))
    on = [*keys, salt_col]
    salted_left = repartition_by_key(left.withColumn(salt_col, left_salt), tasks, on)
    return salted_left.join(
        repartition_by_key(right.withColumn(salt_col, right_salts), tasks, on), on, how
    ).drop(salt_col)


def compute_hot_key_salts(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> dict[int, int]:
    """Map each hot key's hash to a salt count proportional to its share of the rows.

    A key is hot if it alone would fill over half a task. Shares sum to at most one, so the total is
    at most ten salts per task. Sampling affects only the partitioning, never the join result.
    """
    tasks, hashes = tasks or get_shuffle_partitions(df), df.select(
        xxhash64(*keys).alias("key")
    )

    def estimate_salt_counts() -> dict[int, int]:
        counts = hashes.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
        top_counts = dict(counts.orderBy(desc("count"), "key").take(2 * tasks + 1))
        rows_per_task = top_counts.pop(None, 0) / tasks
        loads = {
            key: count / rows_per_task for key, count in top_counts.items() if count > 1
        }
        return {
            key: math.ceil(_SALTS_PER_TASK * load)
            for key, load in loads.items()
            if load > 0.5
        }

    return memoize_per_table(hashes, ("hot keys", tasks), estimate_salt_counts)
