"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao 2018).

A fingerprint's 64 bits form a ring of m segments. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments has at most l * d / m
differing bits. The chain's first segments, whose budget is below one bit, must therefore match and
serve as the shuffle key. Longer prefixes prune the candidate pairs within a bucket, and only the
remaining pairs get the full Hamming distance check. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfgate.functions.names import named, unused_column_name
from shelfgate.llm.columns import sanitize_text
from shelfgate.llm.workers import kernel_column, ship_package, iter_slices
from shelfgate.operators.frames import top_per_key, union_all
from shelfgate.operators.graphs import find_connected_components
from shelfgate.operators.joins import join_dimension
from shelfgate.workspace import materialize

_SEED = 42
_BUCKET_KEY = ["start", "bucket"]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for comparing fingerprints. Only `max_distance` affects the result.

    More `segments` produce more and longer bucket keys. Buckets with more than `max_bucket`
    fingerprints are split repeatedly, without losing matches, until all are within the limit.
    """

    max_distance: int = 2
    segments: int = 5
    max_bucket: int = 512

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= 64:
            raise ValueError(
                "a ring needs more segments than max_distance, and 64 at most"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError("max_bucket must be at least 2 ** max_distance")

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    @property
    def key_length(self) -> int:
        return max(n for n in range(1, self.segments + 1) if not self.budget(n))

    def chain_masks(self, length: int) -> np.ndarray:
        """Return the bitmask of the chain of `length` segments for each starting segment."""
        masks = [
            sum(
                1 << bit
                for bit in range(64)
                if (bit * self.segments // 64 - start) % self.segments < length
            )
            for start in range(self.segments)
        ]
        return np.array(masks, np.uint64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id` (the smallest key in its group).

    Grouping is transitive. Words are split on ASCII whitespace, with A-Z lowercased; a text with
    fewer than `shingle_words` words is one shingle. Texts without words have fingerprint zero and
    match like any other. Rows are matched on text alone, even if their keys are duplicated, and
    component_id is null only if all keys in the group are null.
    """
    fingerprints = _compute_fingerprints(docs, col(key), shingle_words, text)
    groups = join_dimension(
        fingerprints,
        _find_group_representatives(fingerprints, ring).drop("row"),
        "fingerprint",
    )
    return groups.select("row", "fingerprint", "first").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, per group found by `find_near_duplicate_groups`.

    The row with the smallest key is kept, with nulls sorted last. Ties are broken by content
    hash, and identical rows are deduplicated.
    """
    other_cols = (named(name) for name in docs.columns if name != text)
    content = concat(to_json(struct(*other_cols, isnull(text))), sanitize_text(text))
    digest = unhex(sha2(content, 256))
    row_key = struct(
        isnull(key).alias("unnamed"), col(key).alias("key"), digest.alias("digest")
    )
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, row_key, shingle_words, text), ring
    )

    digest_col = unused_column_name(docs, "_digest")
    rank_col = unused_column_name(docs, "_rank")
    digests_to_keep = representatives.where(col("row") == col("first")).select(
        col("row.digest").alias(digest_col)
    )
    # Each task drops its exact duplicates before the shuffle, which the join then reuses.
    distinct_df = top_per_key(
        docs.withColumn(digest_col, digest), [digest_col], [key], 1, rank_col
    )
    deduplicated_df = distinct_df.join(
        digests_to_keep.hint("merge"), digest_col, "left_semi"
    )
    return deduplicated_df.select(*map(named, docs.columns))


def build_fingerprint_edges(
    fingerprints: DataFrame, ring: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (node, other) that span each near-duplicate group of distinct `fingerprint`s."""
    ship_package(fingerprints.sparkSession)
    key_masks = lit(ring.chain_masks(ring.key_length).view(np.int64).tolist())
    chains = fingerprints.select(
        "fingerprint", posexplode(key_masks).alias("start", "mask")
    )
    bucket_key = col("fingerprint").bitwiseAND(col("mask"))
    members = chains.select("start", bucket_key.alias("bucket"), "fingerprint")
    buckets = union_all(_split_oversized_buckets(members, ring)).groupBy(*_BUCKET_KEY)
    candidates = buckets.agg(collect_list("fingerprint").alias("members")).where(
        "size(members) > 1"
    )
    return candidates.mapInArrow(
        partial(_build_spanning_edges, ring=ring), "node bigint, other bigint"
    )


def _compute_fingerprints(
    docs: DataFrame, row_key: Column, shingle_words: int, text: str
) -> DataFrame:
    kernel = partial(_compute_simhashes, shingle_words=shingle_words)
    fingerprint = kernel_column(
        docs.sparkSession, kernel, sanitize_text(text), "bigint"
    )
    return materialize(
        docs.select(row_key.alias("row"), fingerprint.alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, ring: SimHashConfig
) -> DataFrame:
    """Return each distinct fingerprint with its minimum `row` and its group's minimum as `first`."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("row"))
    )
    groups = find_connected_components(build_fingerprint_edges(distinct_df, ring)).toDF(
        "fingerprint", "group"
    )
    members = materialize(distinct_df.join(groups, "fingerprint"))
    representatives = join_dimension(
        members, members.groupBy("group").agg(F.min("row").alias("first")), "group"
    )
    joined_df = distinct_df.join(
        representatives.select("fingerprint", "first"), "fingerprint", "left"
    )
    return joined_df.withColumn("first", coalesce("first", "row"))


def _split_oversized_buckets(
    members: DataFrame, ring: SimHashConfig
) -> Iterator[DataFrame]:
    """Yield the members of buckets within the size limit, repeatedly splitting larger buckets.

    The bits that vary in an oversized bucket are split into max_distance + 1 masks. Near-duplicate
    fingerprints match on at least one mask, so they still share a sub-bucket.
    """
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    submasks = _split_bitmask(col("varying"), ring.max_distance + 1).alias("parts")
    sub_bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    while True:
        stats = members.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_df = materialize(
            stats.where(col("size") > ring.max_bucket).select(*_BUCKET_KEY, submasks)
        )
        if oversized_df.isEmpty():
            yield members
            return
        yield join_dimension(members, oversized_df, _BUCKET_KEY, "left_anti")
        exploded_df = join_dimension(members, oversized_df, _BUCKET_KEY).withColumn(
            "mask", explode("parts")
        )
        members = materialize(
            exploded_df.select("start", sub_bucket.alias("bucket"), "fingerprint")
        )


def _split_bitmask(mask: Column, num_parts: int) -> Column:
    """Distribute a mask's set bits round-robin across `num_parts` masks."""
    bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_submask(part: int) -> Column:
        part_bits = F.filter(set_bits, lambda _, i: i % num_parts == part)
        return aggregate(
            part_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_submask, range(num_parts)))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        majority_bits[i] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], ring: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    """For each slice of buckets, emit one edge from every non-root fingerprint to its component root."""
    for batch in batches:
        for start, stop in iter_slices(batch["members"]):
            buckets = batch[start:stop]
            sizes = buckets["members"].value_lengths().to_numpy()
            members = buckets["members"].flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            start_segments = np.repeat(buckets["start"].to_numpy(), sizes)
            for left, right in _find_close_pairs(
                members.view(np.uint64), start_segments, sizes, ring
            ):
                roots = _union_components(
                    roots, node_indices[left], node_indices[right]
                )
            non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[non_root], "other": nodes[roots[non_root]]}
            )


def _find_close_pairs(
    members: np.ndarray,
    start_segments: np.ndarray,
    sizes: np.ndarray,
    ring: SimHashConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of near-duplicates within each bucket, by increasing index offset."""
    lengths = range(ring.key_length + 1, ring.segments)
    chains = [(ring.chain_masks(length), ring.budget(length)) for length in lengths]
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    for offset in count(1):
        left = indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return
        diff_bits = members[left] ^ members[left + offset]
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[start_segments[left]]) <= budget
            )
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        yield left, left + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (left, right) pair using union-find with full path compression."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
