"""Category suggestions for uncategorized products, which the category reports exclude.

The model is a table of counts per feature and category that is joined to the products. It keeps the
full vocabulary, including rare words, and stays on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnull,
    lit,
    log,
    log1p,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    size,
    struct,
    upper,
)

from shelfgate.operators.joins import join_dimension
from shelfgate.schema import CATEGORIES, PRODUCTS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize, materialize_for_size_stats

_SMOOTHING = 0.2
# Decimal sums do not depend on summation order, which keeps ties between categories exact.
_DECIMAL_TYPE = "decimal(8,6)"


def product_category_suggestions(
    spark: SparkSession, source: Source, hold_out_every: int = 5
) -> DataFrame:
    """Suggest categories using naive Bayes on product name tokens, brand and price bucket.

    Suggestions cover products without a known category, plus a holdout set for evaluating accuracy:
    products whose ID is a multiple of `hold_out_every`. A product that shares no features with the
    training set falls back to the most frequent category.
    """
    data = RetailData(spark, source, reads=[PRODUCTS, CATEGORIES])
    categories = data.accepted(CATEGORIES).select(
        "category_id", col("category_id").alias("category")
    )
    raw_products = data.unjudged(PRODUCTS)
    labelled = join_dimension(
        data.accepted(PRODUCTS),
        categories,
        "category_id",
        "left",
        keys_like=raw_products,
    )
    products = materialize(
        labelled.select("product_id", "category", _product_features())
    )
    needs_prediction = isnull("category") | (col("product_id") % hold_out_every == 0)
    training_df = products.where(~needs_prediction)
    scoring_df = products.where(needs_prediction)

    category_stats = materialize_for_size_stats(
        training_df.groupBy("category").agg(
            count("*").alias("products"), F.sum(size("clues")).alias("all_uses")
        )
    )
    majority_category = category_stats.select(
        _argmax("category", col("products"))
    ).scalar()
    return scoring_df.join(
        _predict_category(training_df, scoring_df, category_stats), "product_id", "left"
    ).select(
        "product_id",
        col("category").alias("known_category_id"),
        coalesce("likeliest", majority_category).alias("suggested_category_id"),
    )


def _product_features() -> Column:
    """Build a feature array of name tokens, brand and two overlapping price buckets."""
    normalized_name = upper(lower("product_name"))
    tokens = regexp_extract_all(normalized_name, lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    log_price = log2("list_price")
    attribute_features = array(
        concat(lit("brand:"), "brand_id"),
        concat(lit("price:"), floor(log_price)),
        concat(lit("price~"), floor(log_price + 0.5)),
    )
    return array_compact(array_union(tokens, attribute_features)).alias("clues")


def _predict_category(
    training_df: DataFrame, scoring_df: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Predict each product's most likely category among those that share a feature with it.

    A category's base score assumes a zero count for all of the product's in-vocabulary features,
    and each matching feature adds a gain. Only observed (feature, category) pairs are thus needed.
    """
    feature = explode("clues").alias("clue")
    # Rollup rows with a null category mark a feature as part of the vocabulary.
    feature_counts = (
        training_df.select("category", feature).rollup("clue", "category").count()
    )
    gain = log1p(col("count") / _SMOOTHING).cast(_DECIMAL_TYPE).alias("gain")
    gains = materialize(
        feature_counts.dropna(subset=["clue"]).select("clue", "category", gain)
    )
    vocab_size = gains.where(isnull("category")).count()

    matches = join_dimension(scoring_df.select("product_id", feature), gains, "clue")
    per_category = matches.groupBy("product_id", "category").agg(
        F.sum("gain").alias("gain"), count("*").alias("clues")
    )
    num_known_features = F.max("clues").over(Window.partitionBy("product_id"))
    candidates = join_dimension(
        per_category.withColumn("clues", num_known_features), category_stats, "category"
    )
    unseen_log_prob = log(_SMOOTHING / (col("all_uses") + _SMOOTHING * vocab_size))
    score = log("products") + col("clues") * unseen_log_prob + col("gain")
    return candidates.groupBy("product_id").agg(
        _argmax("category", score).alias("likeliest")
    )


def _argmax(col_name: str, score: Column) -> Column:
    return min_by(col_name, struct(-score, col_name))
