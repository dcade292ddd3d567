"""Popularity-based product recommendations, weighted by each customer's category affinity.

A product's score is its buyer count times the customer's affinity for its category. Within a
category, popularity alone determines the rank. A customer's best unpurchased products are therefore
near the top of a few rankings (the `shelf` column): one per category they buy from and one for the
whole catalog. Only those need scoring, so cost scales with purchases, not customers times products.

A customer's purchases among a ranking's top 64 products (its head) fit in one bitmask. Nearly every
customer has enough unpurchased products there and is scored in the task that holds their purchases.
Only the remaining customers are joined to the full rankings, to whatever depth is required.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from shelfgate.functions.measures import zero_if_null
from shelfgate.operators.frames import (
    repartition_by_key,
    replicate_rows,
    top_per_key,
    union_all,
)
from shelfgate.operators.grouping import aggregate_by_key
from shelfgate.operators.joins import join_dimension
from shelfgate.operators.sequences import (
    partition_and_order,
    sum_over_key,
    sum_preceding,
)
from shelfgate.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from shelfgate.sizes import estimate_task_count
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize, materialize_for_size_stats

_ALL_CATEGORIES = "all"
# Smoothing prior: every customer starts with the average affinity, weighted as this many purchases.
_PRIOR_PURCHASES = 8
_HEAD_SIZE = 64
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def product_recommendations(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 7, 1), picks: int = 5
) -> DataFrame:
    """Return ranked recommendations of products each customer had not bought before `cutoff`."""
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS, PRODUCTS])
    lines = data.dated_lines("customer_id", "order_day").where(
        col("order_day") < cutoff
    )
    pairs = aggregate_by_key(
        lines.select(*_CUSTOMER_PRODUCT_KEY),
        _CUSTOMER_PRODUCT_KEY,
        lambda df: df.distinct(),
    )
    purchases = data.with_product(pairs, "category_id")
    return recommend(materialize(purchases), picks)


def recommend(purchases: DataFrame, picks: int) -> DataFrame:
    """Pick products for everyone in distinct (customer_id, product_id, category_id) purchases."""
    ranking = _rank_by_popularity(_explode_shelves(purchases))
    head = materialize_for_size_stats(ranking.where(col("place") <= _HEAD_SIZE))
    ownership = materialize_for_size_stats(
        aggregate_by_key(
            purchases, ["customer_id"], lambda df: _summarize_owned_products(df, head)
        )
    )
    category_share = col("shelf_purchases") / max(purchases.count(), 1)
    affinity = when(col("shelf") == _ALL_CATEGORIES, 0).otherwise(
        col("owned") / category_share
    )
    score = (col("buyers") * (_PRIOR_PURCHASES + affinity)).alias("score")

    head_exhausted = ownership.where(_required_head_depth(picks) > _HEAD_SIZE)
    heavy_buyers = materialize_for_size_stats(
        head_exhausted.select("customer_id").distinct()
    )
    tasks = estimate_task_count(ownership, growth=picks)
    regular_ownership = join_dimension(
        ownership, heavy_buyers, "customer_id", "left_anti", tasks=tasks
    )
    heavy_ownership = join_dimension(
        ownership, heavy_buyers, "customer_id", "left_semi"
    )
    heavy_purchases = join_dimension(
        purchases, heavy_buyers, "customer_id", "left_semi"
    )
    scored = (
        _score_head_candidates(
            repartition_by_key(regular_ownership, tasks, ["customer_id"]),
            head,
            score,
            picks,
        ),
        _score_full_ranking_candidates(
            heavy_ownership, heavy_purchases, ranking, score, picks
        ),
    )
    order_by = [desc("score"), "product_id"]
    top_products = union_all(
        top_per_key(df, ["customer_id"], order_by, picks, "pick_no") for df in scored
    )
    return top_products.select("customer_id", "pick_no", "product_id")


def _explode_shelves(purchases: DataFrame) -> DataFrame:
    ranking_keys = array(col("category_id").cast("string"), lit(_ALL_CATEGORIES))
    return purchases.withColumn("shelf", explode(ranking_keys))


def _summarize_owned_products(purchases: DataFrame, head: DataFrame) -> DataFrame:
    """Count `owned` products per customer and ranking; `taken` is a bitmask of owned head ranks."""
    rank_bits = head.select(
        "shelf", "product_id", expr("shiftleft(1L, int(place - 1))").alias("bit")
    )
    with_bits = join_dimension(
        _explode_shelves(purchases), rank_bits, ["shelf", "product_id"], "left"
    )
    return with_bits.groupBy("customer_id", "shelf").agg(
        count("*").alias("owned"), zero_if_null(bit_or("bit")).alias("taken")
    )


def _score_head_candidates(
    ownership: DataFrame, head: DataFrame, score: Column, picks: int
) -> DataFrame:
    """Score the top unpurchased products, assuming each ranking's head has `picks` of them."""
    ranks = ownership.withColumn(
        "place", explode(sequence(lit(1), _required_head_depth(picks)))
    )
    unpurchased = ranks.where(bit_get("taken", col("place") - 1) == 0)
    candidates = join_dimension(unpurchased, head, ["shelf", "place"]).select(
        *_CUSTOMER_PRODUCT_KEY, score
    )
    return candidates.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(F.max("score").alias("score"))


def _required_head_depth(picks: int) -> Column:
    return bit_count("taken") + max(picks, 1)


def _score_full_ranking_candidates(
    ownership: DataFrame,
    purchases: DataFrame,
    ranking: DataFrame,
    score: Column,
    picks: int,
) -> DataFrame:
    """Score the top unpurchased products, searching each ranking as deep as needed."""
    with_depth = ownership.withColumn("reach", col("owned") + picks)
    candidates = join_dimension(
        replicate_rows(with_depth, "reach", "place"), ranking, ["shelf", "place"]
    )
    parts = [
        candidates.select(*_CUSTOMER_PRODUCT_KEY, score),
        purchases.select(*_CUSTOMER_PRODUCT_KEY, lit(True).alias("has")),
    ]
    return (
        union_all(parts)
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(F.max("score").alias("score"), F.max("has").alias("has"))
        .where(isnull("has"))
        .drop("has")
    )


def _rank_by_popularity(exploded_purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count and 1-based rank within each `shelf` it belongs to."""
    buyer_counts = exploded_purchases.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    ranked = partition_and_order(
        buyer_counts.withColumn("fewer", -col("buyers")),
        ["shelf"],
        ["fewer", "product_id"],
    ).scan(before=sum_preceding(lit(1)), shelf_purchases=sum_over_key(col("buyers")))
    return materialize_for_size_stats(
        ranked.rows.withColumn("place", col("before") + 1).drop("fewer", "before")
    )
