"""Conflict-constrained best-fit packing of documents into training sequences.

A document is split only if it exceeds the capacity (Ding et al. 2024). Pieces are hash-partitioned
into shards of bounded size, so each shard is representative of the corpus regardless of source or
cluster skew. Within a shard, pieces are packed in descending order of length. Open bins are sorted
by remaining capacity and use bitmaps to track the sources and duplicate clusters that have reached
their limit. Each piece goes into the compatible bin with the least remaining capacity that fits it.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfgate.llm.workers import ship_package
from shelfgate.operators.joins import join_dimension
from shelfgate.session import get_shuffle_partitions
from shelfgate.workspace import materialize

_PACKING_ORDER = [("n_tokens", "descending"), ("draw", "ascending")]
# Identical rows hash to the same shard, but are salted if they exceed this fraction of its size.
_HOT_KEY_FRACTION = 1 / 64


def pack_documents(
    docs: DataFrame,
    capacity: int = 2_048,
    max_per_source: int | None = 1,
    shard_pieces: int = 4_096,
    tokens: str = "token_ids",
    key: str = "doc_id",
    source: str = "source",
    cluster: str = "cluster",
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    A sequence holds at most one piece per cluster and `max_per_source` pieces per source (None for
    no limit). Null sources and clusters are unconstrained. With the default limit, a source with a
    third of all pieces therefore requires that many sequences, even if they are mostly empty.

    The output has the key, source and cluster; doc_offset and n_tokens, which locate the piece in
    its document; and sequence_id and sequence_offset. `tokens` holds either token counts or token
    ids, in which case each piece's ids are returned as token_ids. A document with empty or null
    tokens yields one row without a sequence. Duplicate rows are each packed. The result does not
    depend on row order.
    """
    if capacity < 1 or (max_per_source is not None and max_per_source < 1):
        raise ValueError("capacity and max_per_source must be at least 1")
    ship_package(docs.sparkSession)
    inputs = docs.select(key, source, cluster, tokens).toDF(
        "key", "source", "cluster", "tokens"
    )
    materialized = materialize(_split_into_pieces(inputs, capacity))
    pieces = materialized.drop("token_ids")
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in pieces.dtypes)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, max_per_source or capacity)

    shards = _assign_shards(pieces, shard_pieces).groupBy("shard")
    packed = shards.applyInArrow(
        pack, f"{ddl}, sequence_id bigint, sequence_offset bigint"
    )
    if "token_ids" in materialized.columns:
        # Shards carry only lengths, so join the token ids back onto each piece after packing.
        packed = packed.join(
            materialized.select("serial", "token_ids").hint("merge"), "serial"
        )
    aliases = {"key": key, "source": source, "cluster": cluster}
    output_columns = (name for name in packed.columns if name not in ("draw", "serial"))
    return packed.select(
        *(col(name).alias(aliases.get(name, name)) for name in output_columns)
    )


def assemble_sequences(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Aggregate packed pieces into one row per sequence with its keys, offsets and token_ids."""
    piece = struct("sequence_offset", col(key).alias("key"), "token_ids")
    by_sequence = pieces.where(isnotnull("sequence_id")).groupBy("sequence_id")
    return by_sequence.agg(sort_array(collect_list(piece)).alias("pieces")).select(
        "sequence_id",
        col("pieces.key").alias(f"{key}s"),
        col("pieces.sequence_offset").alias("offsets"),
        flatten("pieces.token_ids").alias("token_ids"),
    )


@dataclass(slots=True)
class _Bin:
    number: int
    free: int
    full_sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    items: Sequence[tuple[int, int | None, int | None]],
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Pack (size, source index, cluster index) items in order and return each one's (bin, offset).

    Ties between compatible bins with equal remaining capacity go to the oldest bin.
    """
    open_bins, num_bins, placements = [], 0, []
    sort_key = attrgetter("free", "number")
    for size, source, cluster in items:
        source_bit, cluster_bit = (
            0 if n is None else 1 << n for n in (source, cluster)
        )
        for i in range(bisect_left(open_bins, (size, 0), key=sort_key), len(open_bins)):
            target_bin = open_bins[i]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                del open_bins[i]
                break
        else:
            target_bin = _Bin(num_bins, capacity)
            num_bins = num_bins + 1
        placements.append((target_bin.number, capacity - target_bin.free))
        target_bin.free -= size
        target_bin.clusters |= cluster_bit
        target_bin.per_source[source] += 1
        if target_bin.per_source[source] >= max_per_source:
            target_bin.full_sources |= source_bit
        if target_bin.free:
            insort(open_bins, target_bin, key=sort_key)
    return placements


def _split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    has_ids = dict(docs.dtypes)["tokens"].startswith("array")
    length = greatest(F.size("tokens") if has_ids else col("tokens"), lit(0)).cast(
        "bigint"
    )
    starts = sequence(lit(0), greatest(length - 1, lit(0)), lit(capacity))
    start = col("doc_offset")
    columns = {
        "n_tokens": least(length - start, lit(capacity)),
        "draw": xxhash64("key", "source", "cluster", length, start),
        "serial": monotonically_increasing_id(),
    }
    if has_ids:
        columns["token_ids"] = F.slice("tokens", start.cast("int") + 1, capacity)
    return (
        docs.withColumn("doc_offset", explode(starts))
        .withColumns(columns)
        .drop("tokens")
    )


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Hash-partition materialized pieces into shards, salting hot keys with the row id."""
    num_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    counts = pieces.groupBy("draw").count()
    hot_keys = materialize(
        counts.where(col("count") > max(_HOT_KEY_FRACTION * shard_pieces, 1))
    )
    salted_hash = xxhash64("draw", when(isnotnull("count"), col("serial")))
    joined = join_dimension(pieces, hot_keys, "draw", "left")
    sharded = joined.withColumn(
        "shard", pmod(salted_hash, lit(num_shards)).cast("int")
    ).drop("count")
    # Assign shards to tasks round-robin. Hashing would give some tasks several and others none.
    return sharded.repartitionById(
        min(num_shards, get_shuffle_partitions(pieces)), "shard"
    )


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    ordered = shard.drop_columns("shard").sort_by(_PACKING_ORDER)
    sizes = ordered["n_tokens"].to_numpy()
    sources, clusters = (
        ordered[name].combine_chunks().dictionary_encode().indices.to_pylist()
        for name in ("source", "cluster")
    )
    items = [item for item in zip(sizes.tolist(), sources, clusters) if item[0]]
    placements = np.zeros((len(sizes), 2), np.int64)
    placements[: len(items)] = np.reshape(
        pack_best_fit(items, capacity, max_per_source), (-1, 2)
    )
    sequence_ids = pa.array(
        shard["shard"][0].as_py() << 24 | placements[:, 0], mask=sizes == 0
    )
    packed = ordered.append_column("sequence_id", sequence_ids)
    return packed.append_column(
        "sequence_offset", pa.array(placements[:, 1], mask=sizes == 0)
    )
