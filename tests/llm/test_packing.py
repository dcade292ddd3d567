"""Test sequence packing against brute-force best fit and by reconstructing the documents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfgate.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from shelfgate.session import create_small_df
from tests.comparison import to_multiset
from tests.llm import corpora

ENCODED_DDL = "doc_id bigint, source string, cluster bigint, token_ids array<int>"


def make_encoded_rows(count=400):
    rng = random.Random(0)
    sources = ["hot", "hot", None, *"abcd"]
    clusters = [0, None, *range(200)]
    lengths = (rng.choice([0, 64, 128, 1_000, *range(1, 50)]) for _ in range(count))
    return [
        (
            doc_id,
            rng.choice(sources),
            rng.choice(clusters),
            rng.choices(range(999), k=length),
        )
        for doc_id, length in enumerate(lengths)
    ]


@pytest.mark.parametrize("max_per_source", [1, 2, 100])
def test_best_fit_assigns_each_item_to_tightest_compatible_bin(max_per_source):
    rng = random.Random(max_per_source)
    sizes = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    items = [
        (n, rng.choice([0, 0, 1, 2, None]), rng.choice([None, *range(90)]))
        for n in sizes
    ]
    bins, expected = [], []
    for size, source, cluster in items:
        candidate_bins = [
            (-sum(item[0] for item in bin_items), bin_index)
            for bin_index, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= 100
            and (
                source is None
                or [item[1] for item in bin_items].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [item[2] for item in bin_items])
        ]
        negated_load, bin_index = min(candidate_bins)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        expected.append((bin_index, -negated_load))
    assert pack_best_fit(items, 100, max_per_source) == expected


def test_packs_every_token_once_and_respects_constraints(either_spark):
    rows = [*make_encoded_rows(), (-1, None, None, None)]
    docs = corpora.with_clashing_columns(
        create_small_df(either_spark, rows, ENCODED_DDL), "shard", "draw"
    )
    packed_df = pack_documents(docs, capacity=64, max_per_source=2, shard_pieces=150)
    sequences = corpora.collect_by_key(assemble_sequences(packed_df), "sequence_id")
    reconstructed = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in packed_df.orderBy("doc_offset").collect():
        assert (
            chunk.doc_offset == len(reconstructed[chunk.doc_id])
            and chunk.doc_offset % 64 == 0
        )
        assert (chunk.sequence_id is None) == (chunk.n_tokens == 0)
        if chunk.n_tokens:
            tokens = sequences[chunk.sequence_id]["token_ids"]
            reconstructed[chunk.doc_id] += tokens[chunk.sequence_offset :][
                : chunk.n_tokens
            ]
            chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert reconstructed == {doc_id: tokens or [] for doc_id, _, _, tokens in rows}
    for chunks in chunks_by_sequence.values():
        for column, limit in (("source", 2), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    lengths = [len(sequence["token_ids"]) for sequence in sequences.values()]
    assert max(lengths) == 64 and sum(lengths) > 0.95 * 64 * len(lengths)


def test_layout_is_independent_of_row_order(spark):
    rows = [
        (doc_id // 2, source, cluster, len(tokens))
        for doc_id, source, cluster, tokens in make_encoded_rows()
    ]
    rows += [*rows[:20], (None, "a", 1, 5)]
    input_dfs = (
        create_small_df(
            spark,
            ordered_rows,
            "doc_id bigint, source string, cluster bigint, length int",
        )
        for ordered_rows in (rows, rows[::-1])
    )
    first, second = (
        to_multiset(pack_documents(df, 64, shard_pieces=200, tokens="length"))
        for df in input_dfs
    )
    assert first == second


def test_duplicate_rows_do_not_skew_shards(spark):
    constant_columns = {
        "doc_id": lit(1),
        "source": lit("hot"),
        "cluster": lit(7),
        "length": lit(9),
    }
    packed_df = pack_documents(
        spark.range(5_000).withColumns(constant_columns),
        shard_pieces=500,
        tokens="length",
    )
    sequence_ids = [row.sequence_id for row in packed_df.collect()]
    assert len(set(sequence_ids)) == 5_000
    assert (
        max(Counter(sequence_id >> 24 for sequence_id in sequence_ids).values()) < 650
    )


def test_lengths_and_tokens_are_each_shuffled_once(spark, capsys):
    docs = create_small_df(spark, make_encoded_rows(), ENCODED_DDL).withColumn(
        "length", F.size("token_ids")
    )
    pack_documents(docs, 64, shard_pieces=150, tokens="length").explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    pack_documents(docs, 64, shard_pieces=150).explain("formatted")
    token_nodes = (
        node for node in capsys.readouterr().out.split("\n\n") if "token_ids" in node
    )
    operator_counts = Counter(node.split()[1] for node in token_nodes)
    assert (operator_counts["Exchange"], operator_counts["FlatMapGroupsInArrow"]) == (
        1,
        0,
    )


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(create_small_df(spark, [], ENCODED_DDL)).collect() == []
