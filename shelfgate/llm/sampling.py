"""Deterministic, size-bounded sampling of labelled texts for training classifiers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from shelfgate.session import create_small_df

_TIERS_PER_HALVING = 32


def balanced_sample(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole texts, up to `max_bytes` in total, with an equal byte budget per label.

    `examples` must have non-null `label` and `text` columns. Texts are hashed into tiers of
    geometrically decreasing probability, so some tiers have a useful size for any corpus size.
    Tiers are selected rarest first, skipping those that exceed the remaining budget. Duplicate
    texts count once. Computing the tier sizes (at most about 2,000 tiers per label) shuffles only
    each text's hash and length.
    """
    uniform_hash = (
        shiftrightunsigned(xxhash64("text"), 1).cast("double") + 1
    ) / 2.0**63
    tiered_df = examples.withColumn(
        "tier", floor(-_TIERS_PER_HALVING * log2(uniform_hash))
    )
    text_sizes = tiered_df.select(
        "tier", "label", xxhash64("text"), octet_length("text").alias("size")
    )
    tier_sizes = (
        text_sizes.distinct().groupBy("tier", "label").agg(F.sum("size")).collect()
    )
    label_budget = max_bytes / max(len({label for _, label, _ in tier_sizes}), 1)
    used_bytes, selected_tiers = Counter(), []
    for tier, label, size in sorted(tier_sizes, reverse=True):
        if used_bytes[label] + size <= label_budget:
            used_bytes[label] += size
            selected_tiers.append((tier, label))
    schema = f"tier bigint, label {dict(examples.dtypes)['label']}"
    selected_df = broadcast(
        create_small_df(examples.sparkSession, selected_tiers, schema)
    )
    return (
        tiered_df.join(selected_df, ["tier", "label"])
        .select("label", "text")
        .distinct()
    )
