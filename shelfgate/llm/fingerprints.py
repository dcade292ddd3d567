"""Threshold-scaled document sketches (FracMinHash; Irber et al. 2022), in plain Spark SQL.

A sketch holds every shingle hash in the lowest 1/scale of the hash range. The threshold is the same
for all texts, so sketch size grows with text length, a collection's sketch is the union of its
members' sketches, and the fraction of a short text's hashes found in a long text's sketch is an
unbiased containment estimate. Fixed-size sketches support neither across very different lengths.

With the threshold alone, many very short texts would get empty, and therefore identical, sketches.
These are padded with the next smallest hashes, and two sketches are compared only over the hash
range that both cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from shelfgate.llm.columns import let, record, sanitize_text, with_struct_fields
from shelfgate.operators.joins import join_dimension
from shelfgate.workspace import materialize

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class SketchScaling:
    """Sketch sampling parameters: keep one hash in `scale`, but at least the `min_hashes` smallest.

    Sketches must be merged and compared using the same scaling they were built with.
    """

    scale: int = 8
    min_hashes: int = 16

    def __post_init__(self):
        if self.scale < 1 or self.min_hashes < 0:
            raise ValueError("scale must be at least 1, and min_hashes at least 0")

    @property
    def threshold(self) -> Column:
        return lit(_MAX_HASH // self.scale)

    def retained(self, hashes: Column) -> Column:
        """Build a sketch from hashes, or downsample an existing sketch without the source text."""

        def ensure_min_hashes(sampled: Column) -> Column:
            smallest = F.slice(_sort_distinct(hashes), 1, self.min_hashes)
            return when(size(sampled) >= self.min_hashes, sampled).otherwise(smallest)

        return let(
            _sort_distinct(_filter_hashes_up_to(hashes, self.threshold)),
            ensure_min_hashes,
        )

    def reach(self, sketch: Column) -> Column:
        """Return the upper bound of the range in which the sketch contains all its text's hashes."""
        cutoff = greatest(self.threshold, try_element_at(sketch, lit(-1)))
        return when(size(sketch) < self.min_hashes, _MAX_HASH).otherwise(cutoff)


def sketch_documents(
    docs: DataFrame,
    scaling: SketchScaling = SketchScaling(),
    shingle_words: int = 5,
    text: str = "text",
    sketch: str = "sketch",
) -> DataFrame:
    """Add a sketch column with each text's distinct retained hashes in ascending order.

    Words are split on ASCII whitespace, and a text with fewer than `shingle_words` words forms one
    shingle. Only null or blank texts have an empty sketch, unless `min_hashes` is zero.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return shiftrightunsigned(xxhash64(F.slice(words, start, shingle_words)), 1)

        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    words = array_remove(split(sanitize_text(text), r"[\x20\x09-\x0D]+"), "")
    word_hashes = transform(words, lambda word: xxhash64(word))
    retained = let(let(word_hashes, hash_shingles), scaling.retained)
    return with_struct_fields(docs, record(**{sketch: retained}))


def merged(
    first: Column, second: Column, scaling: SketchScaling = SketchScaling()
) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return scaling.retained(concat(first, second))


def resemblance(
    first: Column, second: Column, scaling: SketchScaling = SketchScaling()
) -> Column:
    """Estimate the Jaccard similarity. Returns 1 for identical sketches, including empty ones."""
    first, second = _align_sketches(first, second, scaling)
    n_shared = size(array_intersect(first, second))
    n_union = size(array_union(first, second))
    return coalesce(try_divide(n_shared, n_union), lit(1.0))


def containment(
    part: Column, whole: Column, scaling: SketchScaling = SketchScaling()
) -> Column:
    """Estimate the fraction of `part`'s shingles in `whole`; null if `part` is empty once aligned."""
    part, whole = _align_sketches(part, whole, scaling)
    return try_divide(size(array_intersect(part, whole)), size(part))


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as comma-separated, 16-digit hex hashes."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ","))


def merge_sketches(
    sketches_df: DataFrame,
    by: Sequence[str] = (),
    scaling: SketchScaling = SketchScaling(),
) -> DataFrame:
    """Return one row per distinct `hash` up to the threshold, per group or across all rows.

    A group may cover a third of the corpus, so its sketch is never collected into a single array.
    """
    sampled = _filter_hashes_up_to(col("sketch"), scaling.threshold)
    return sketches_df.select(*by, explode(sampled).alias("hash")).distinct()


def estimate_containment(
    sketches_df: DataFrame,
    collection_df: DataFrame,
    key: str = "doc_id",
    scaling: SketchScaling = SketchScaling(),
) -> DataFrame:
    """Estimate each document's containment in a collection built by `merge_sketches`.

    Returns the key, `n_hashes` (hashes up to the threshold) and `containment`, which is null when
    `n_hashes` is 0. Rows with the same key are aggregated together.
    """
    sampled = _filter_hashes_up_to(col("sketch"), scaling.threshold)
    hashes_df = materialize(
        sketches_df.select(key, explode_outer(sampled).alias("hash"))
    )
    lookup_df = materialize(
        collection_df.select("hash", lit(True).alias("found")).distinct()
    )
    grouped = join_dimension(hashes_df, lookup_df, "hash", "left").groupBy(key)
    match_ratio = try_divide(count("found"), count("hash"))
    return grouped.agg(
        count("hash").alias("n_hashes"), match_ratio.alias("containment")
    )


def _align_sketches(
    first: Column, second: Column, scaling: SketchScaling
) -> tuple[Column, Column]:
    cutoff = least(scaling.reach(first), scaling.reach(second))
    return _filter_hashes_up_to(first, cutoff), _filter_hashes_up_to(second, cutoff)


def _filter_hashes_up_to(hashes: Column, limit: Column) -> Column:
    return let(
        limit, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
    )


def _sort_distinct(hashes: Column) -> Column:
    return sort_array(array_distinct(hashes))
