"""Exact mining of frequent itemsets up to a maximum size, for any number and size of baskets.

Itemsets are extended one item at a time, and only from occurrences of frequent itemsets (Apriori).
Enumerating a basket's item pairs is quadratic in its size, so only small baskets are counted that
way. Each large basket is instead assigned one bit in a multi-word bitmask kept for every item. An
itemset's support in large baskets is the bit count of the intersection of its items' masks.

An itemset that occurs in no small basket must still be generated as a candidate. Its last large
basket does that, so a large basket joins only items that may share enough earlier large baskets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from shelfgate.functions.measures import zero_if_null, total
from shelfgate.operators.frames import repartition_by_key, union_all
from shelfgate.operators.grouping import aggregate_by_key
from shelfgate.operators.joins import join_dimension, salted_join
from shelfgate.sizes import estimate_task_count, estimate_tasks_for_rows
from shelfgate.workspace import (
    release_materialized,
    materialize,
    materialize_for_size_stats,
)

_LARGEST_SMALL_BASKET = 32
# A basket's self-join is salted into buckets of about this many items to spread it across tasks.
_ITEMS_PER_SALT = 500
# An itemset whose support may exceed this is counted in buckets spread across tasks.
_BASKETS_PER_PART = 50_000


@dataclass(frozen=True, eq=False)
class BasketStats:
    """Per-basket and per-item statistics, built by `compute_basket_stats` before mining starts.

    `supports` lists each frequent item with its `support` (basket count) and `large_support` (large
    basket count). `tasks` is the task count for the basket items, and `pair_tasks` for their pairs.
    """

    baskets: int
    large_baskets: DataFrame
    supports: DataFrame
    masks: DataFrame
    growth: float
    tasks: int | None
    pair_tasks: int | None


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    tally: BasketStats | None = None,
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    `basket_items` holds distinct non-null (basket, item) rows and is read several times. Returns
    item_1, item_2 and so on in ascending order, padded with nulls, plus set_size and baskets. Pass
    a precomputed `compute_basket_stats(basket_items, min_baskets)` as `tally` to reuse it.
    """
    tally = tally or compute_basket_stats(basket_items, min_baskets)
    masks, join_tasks, tasks, results = tally.masks, tally.tasks, tally.pair_tasks, []
    occurrences = [
        _get_small_basket_occurrences(basket_items, tally),
        materialize_for_size_stats(_get_large_basket_occurrences(tally, min_baskets)),
    ]
    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        extended = union_all(
            _extend_itemsets(df, item_cols, join_tasks) for df in occurrences
        )
        candidates = extended.where(_is_viable_occurrence(min_baskets))
        if size == max_size:
            frequent = _count_candidate_support(
                candidates, item_cols, masks, min_baskets, tasks
            )
        else:
            candidates = materialize(candidates)
            frequent = materialize(
                _count_candidate_support(
                    candidates, item_cols, masks, min_baskets, tasks
                )
            )
            is_extendable = isnull("earlier") | (col("in_large") >= min_baskets)
            next_occurrences = join_dimension(
                candidates, frequent, item_cols, tasks=tasks
            ).where(is_extendable)
            next_occurrences = materialize(next_occurrences.select(*candidates.columns))
            release_materialized(*occurrences, candidates)
            occurrences = [next_occurrences]
            join_tasks, tasks = estimate_task_count(
                next_occurrences
            ), estimate_task_count(next_occurrences, tally.growth)
        results.append(frequent.drop("in_large").withColumn("set_size", lit(size)))
    return union_all(results)


def compute_basket_stats(basket_items: DataFrame, min_baskets: int) -> BasketStats:
    """Aggregate once by basket and once by item, keeping only the frequent items."""
    tasks = estimate_task_count(basket_items)
    basket_sizes = materialize_for_size_stats(count_basket_items(basket_items, tasks))
    large_baskets = _assign_large_basket_bits(basket_sizes)
    basket_count, row_count, growth = basket_sizes.agg(
        count("*"), total("count"), _estimate_pairs_per_item()
    ).first()
    release_materialized(basket_sizes)

    per_word = join_dimension(
        basket_items, large_baskets, "basket", "left", tasks=tasks
    ).groupBy("item", "word")
    words = materialize(
        per_word.agg(count("*").alias("count"), bit_or("bit").alias("bits"))
    )
    per_item = words.groupBy("item").agg(
        total("count").alias("support"), total(bit_count("bits")).alias("large_support")
    )
    supports = materialize(per_item.where(col("support") >= min_baskets))
    all_masks = words.dropna(subset=["word"]).drop("count")
    masks = materialize(all_masks.join(supports.hint("merge"), "item", "left_semi"))
    release_materialized(words)
    pair_tasks = tasks and estimate_tasks_for_rows(basket_items, row_count * growth)
    return BasketStats(
        basket_count, large_baskets, supports, masks, growth, tasks, pair_tasks
    )


def count_basket_items(basket_items: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the item `count` for each basket."""
    keys = ["basket"]
    return aggregate_by_key(
        basket_items, keys, lambda df: df.groupBy(*keys).count(), tasks=tasks
    )


def _estimate_pairs_per_item() -> Column:
    """Estimate the number of candidates generated per occurrence, to choose a task count."""
    pairs = col("count") * (least("count", lit(_LARGEST_SMALL_BASKET)) - 1) / 2
    return when(F.sum(pairs) > 0, F.sum(pairs) / F.sum("count")).otherwise(1)


def _assign_large_basket_bits(basket_sizes: DataFrame) -> DataFrame:
    """Assign each large basket a word index and a bit in the item bitmasks."""
    basket_sizes = basket_sizes.where(col("count") > _LARGEST_SMALL_BASKET)
    numbered = materialize(
        basket_sizes.withColumn("number", monotonically_increasing_id())
    )
    return numbered.select(
        "basket",
        expr("number div 64").alias("word"),
        expr("shiftleft(1L, int(number % 64))").alias("bit"),
        ceil(col("count") / _ITEMS_PER_SALT).cast("int").alias("salts"),
    )


def _get_small_basket_occurrences(
    basket_items: DataFrame, tally: BasketStats
) -> DataFrame:
    """Return the occurrences of frequent items in small baskets, to seed candidate generation."""
    small_basket_items = join_dimension(
        basket_items, tally.large_baskets, "basket", "left_anti", tasks=tally.tasks
    )
    frequent = join_dimension(
        small_basket_items,
        tally.supports,
        "item",
        keys_like=basket_items,
        tasks=tally.tasks,
    )
    return _to_singleton_itemsets(frequent)


def _get_large_basket_occurrences(tally: BasketStats, min_baskets: int) -> DataFrame:
    """Decode the item occurrences in large baskets from the masks, to seed candidate generation.

    `earlier` is the item's mask for preceding baskets ORed into one word, and `hidden` is the
    number of bits lost to collisions. Both are null for an itemset in a small basket.
    """
    preceding = (
        Window.partitionBy("item")
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = tally.masks.join(tally.supports.hint("merge"), "item").withColumns(
        {
            "folded": zero_if_null(bit_or("bits").over(preceding)),
            "counted": zero_if_null(F.sum(bit_count("bits")).over(preceding)),
        }
    )
    # Mask of all lower bits. The sign bit is handled separately to avoid overflow.
    lower_mask = when(col("bit") < 0, bitwise_not("bit")).otherwise(col("bit") - 1)
    lower_bits = col("bits").bitwiseAND(lower_mask)
    earlier_bits = lower_bits.bitwiseOR(col("folded"))
    collisions = col("counted") + bit_count(lower_bits) - bit_count(earlier_bits)
    joined = join_dimension(
        cumulative, tally.large_baskets, "word", keys_like=tally.masks
    )
    large_basket_items = joined.where(col("bits").bitwiseAND(col("bit")) != 0)
    occurrences = large_basket_items.withColumns(
        {"earlier": earlier_bits, "hidden": collisions}
    )
    return _to_singleton_itemsets(
        occurrences.where(_is_viable_occurrence(min_baskets)),
        "earlier",
        "hidden",
        "salts",
    )


def _to_singleton_itemsets(basket_items: DataFrame, *kept: str) -> DataFrame:
    item_aliases = (col("item").alias(name) for name in ("item_1", "rarest"))
    return basket_items.select(
        "basket", *item_aliases, "support", "large_support", *kept
    )


def _is_viable_occurrence(min_baskets: int) -> Column:
    """Match occurrences in small baskets, and those that may be frequent in large baskets alone."""
    max_support = 1 + bit_count("earlier") + col("hidden")
    return isnull("earlier") | (max_support >= min_baskets)


def _extend_itemsets(
    occurrences: DataFrame, item_cols: list[str], tasks: int | None
) -> DataFrame:
    """Self-join itemsets in a basket that differ only in their last item, extending them by one.

    Occurrences without `salts` all come from small baskets. Both sides of their join are identical,
    so Spark computes and shuffles them only once.
    """
    *prefix_cols, last_col, new_col = item_cols
    keys = ["basket", *prefix_cols]

    def alias_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.alias("first"), df.alias("second").hint("merge")

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"first.{name}"), col(f"second.{name}")

    (left_item, right_item), supports, rarest = (
        get_column_pair(last_col),
        get_column_pair("support"),
        get_column_pair("rarest"),
    )
    columns = {
        last_col: left_item,
        new_col: right_item,
        "rarest": when(supports[0] <= supports[1], rarest[0]).otherwise(rarest[1]),
        "support": least(*supports),
        "large_support": least(*get_column_pair("large_support")),
    }
    if "salts" in occurrences.columns:
        joined = salted_join(
            *alias_join_sides(occurrences), keys, col("salts"), tasks=tasks
        )
        columns |= {
            "earlier": col("first.earlier").bitwiseAND(col("second.earlier")),
            "hidden": least(*get_column_pair("hidden")),
            "salts": col("first.salts"),
        }
    else:
        left, right = alias_join_sides(repartition_by_key(occurrences, tasks, keys))
        joined = left.join(right, keys)
    ordered_pairs = joined.where(left_item < right_item)
    return ordered_pairs.select(
        *keys, *(value.alias(name) for name, value in columns.items())
    )


def _prune_candidates(
    candidates: DataFrame, item_cols: list[str], min_baskets: int, tasks: int | None
) -> DataFrame:
    """Count support in small baskets, and prune itemsets that large baskets cannot make frequent.

    An itemset's support cannot exceed that of any of its items. This upper bound identifies the
    itemsets common enough to count in buckets, and prunes most others in the task that counts them.
    """
    group_cols = [*item_cols, "rarest", "support", "large_support"]
    num_buckets = ceil(col("support") / _BASKETS_PER_PART)
    bucket = pmod(xxhash64("basket"), num_buckets).alias("part")
    bucketed = candidates.select(
        *group_cols, bucket, isnull("earlier").alias("is_small")
    )
    per_bucket = repartition_by_key(bucketed, tasks, [*item_cols, "part"]).groupBy(
        *group_cols, "part"
    )
    partial_counts = per_bucket.agg(count_if("is_small").alias("in_small"))
    may_be_frequent = col("in_small") + col("large_support") >= min_baskets
    per_itemset = partial_counts.where((num_buckets > 1) | may_be_frequent).groupBy(
        *item_cols, "rarest"
    )
    return per_itemset.agg(F.sum("in_small").alias("in_small"))


def _count_candidate_support(
    candidates: DataFrame,
    item_cols: list[str],
    masks: DataFrame,
    min_baskets: int,
    tasks: int | None,
) -> DataFrame:
    """Return frequent candidates with their support, checking only the rarest item's mask words."""
    pruned = materialize_for_size_stats(
        _prune_candidates(candidates, item_cols, min_baskets, tasks)
    )
    words = join_dimension(
        pruned, masks.toDF("rarest", "word", "shared"), "rarest", "left", tasks=tasks
    )
    other_masks = masks.toDF("other", "word", "bits")
    for item, next_item in pairwise(map(col, item_cols)):
        # Skip the rarest item, whose mask is already in the intersection.
        words = words.withColumn(
            "other", when(item < col("rarest"), item).otherwise(next_item)
        )
        words = join_dimension(
            words, other_masks, ["other", "word"], "left", tasks=tasks
        )
        words = words.withColumn("shared", col("shared").bitwiseAND(col("bits"))).drop(
            "bits"
        )
    large_support = zero_if_null(F.sum(bit_count("shared")))
    supports = words.groupBy(*item_cols, "rarest").agg(
        (first("in_small") + large_support).alias("baskets"),
        large_support.alias("in_large"),
    )
    return supports.where(col("baskets") >= min_baskets).drop("rarest")
