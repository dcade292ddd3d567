"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfgate.llm.queries import simhash_components
from shelfgate.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from shelfgate.session import create_small_df
from tests.comparison import to_multiset
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_hamming_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def make_near_duplicate_chain(seed, count):
    """Yield a chain of near-duplicate texts, each differing from the previous one by one word."""
    rng = random.Random(seed)
    words = prose(seed, 600).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = str(rng.random())
        yield " ".join(words)


def test_components_match_brute_force_comparison(either_spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_chain(1, 40),
        *map(prose, range(30)),
        *[prose(3)] * 40,
    ]
    random.Random(0).shuffle(texts)
    make_documents(either_spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(simhash, texts))
    components = find_connected_components(
        range(len(texts)), find_hamming_pairs(fingerprints, 2)
    )
    assert any(
        len({fingerprints[doc_id] for doc_id in component}) > 2
        for component in components.values()
    )
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in components
    )
    assert to_multiset(simhash_components(either_spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "ring",
    [
        SimHashConfig(),
        SimHashConfig(max_bucket=8),
        SimHashConfig(3, 7, 40),
        SimHashConfig(2, 3),
        SimHashConfig(1, 4, 16),
        SimHashConfig(0, 1),
    ],
    ids=str,
)
def test_skewed_buckets_preserve_connected_components(spark, ring):
    rng = random.Random(0)

    def flip_random_bits(value, positions, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(positions, rng.randint(1, max_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(600)]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, range(64), 4) for centre in centres),
    }
    fingerprints |= {
        flip_random_bits(centres[0], range(0, 64, 3), 9) for _ in range(900)
    }
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = build_fingerprint_edges(fingerprints_df, ring).collect()
    pairs = (
        (fingerprints[a], fingerprints[b])
        for a, b in find_hamming_pairs(fingerprints, ring.max_distance)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_null_and_duplicate_ids_do_not_merge_groups(spark):
    docs = make_documents(
        spark, list(map(prose, [1, 1, 2, 3, 3, 4])), ids=[7, None, 7, 9, 9, None]
    )
    results = to_multiset(find_near_duplicate_groups(docs).drop("fingerprint"))
    assert results == Counter([(7, 7), (None, 7), (7, 7), (9, 9), (9, 9), (None, None)])


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose(5, 200_000)
    texts = [
        prose(1),
        prose(1).upper(),
        prose(2),
        prose(3),
        None,
        "",
        long_text,
        long_text + " more",
    ]
    docs = make_documents(spark, texts, ids=[None, 4, 4, None, 3, 2, 9, 8])
    docs = corpora.with_clashing_columns(docs.union(docs), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(4, texts[1]), (4, texts[2]), (None, texts[3]), (2, ""), (8, texts[7])]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(expected)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_rejects_config_with_too_few_segments_for_max_distance():
    with pytest.raises(ValueError):
        SimHashConfig(max_distance=5, segments=5)
