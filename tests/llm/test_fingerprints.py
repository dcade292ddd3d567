"""Test scaled sketches against exact shingle sets."""

from statistics import fmean

import pytest
from pyspark.sql.functions import avg, col

from shelfgate.llm import fingerprints
from shelfgate.llm.fingerprints import (
    SketchScaling,
    containment,
    merge_sketches,
    resemblance,
    sketch_documents,
)
from shelfgate.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose, collect_by_key


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def compare_pair(spark, first, second, *metrics):
    pair_df = create_small_df(spark, [(first, second)], "first string, second string")
    for column in pair_df.columns:
        pair_df = sketch_documents(pair_df, text=column, sketch=column)
    return pair_df.select(
        *(metric(col("first"), col("second")) for metric in metrics)
    ).first()


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 3_000),
        prose(0, 60),
        "a b c d e f",
        "b a c d e f",
    ]
    scalings = {
        "all": SketchScaling(1),
        "bare": SketchScaling(min_hashes=0),
        "coarse": SketchScaling(32),
    }
    docs = sketch_documents(make_documents(spark, texts))
    for name, scaling in scalings.items():
        docs = sketch_documents(docs, scaling, sketch=name)
    results = collect_by_key(
        docs.withColumn("reduced", SketchScaling(32).retained(col("sketch")))
    )
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        assert len(row["all"]) == len(shingles(text))
        assert row["bare"] == [value for value in row["all"] if value < 2**63 / 8]
        assert row["sketch"] == row["all"][: max(len(row["bare"]), 16)]
        assert row["reduced"] == row["coarse"]


def test_short_texts_have_distinct_sketches_and_exact_similarity(spark):
    texts = sorted({prose(seed, 1 + seed % 12) for seed in range(300)})
    sketches_df = sketch_documents(make_documents(spark, texts)).select("sketch")
    assert sketches_df.distinct().count() == len(texts)
    assert compare_pair(spark, "good day", "bad night", containment, resemblance) == (
        0,
        0,
    )
    assert compare_pair(
        spark, "a b c d e f", "a b c d e f g h", containment, resemblance
    ) == (1, 0.5)


@pytest.mark.parametrize("extra_words", [0, 60, 1_500])
def test_hashes_above_threshold_do_not_bias_estimates(spark, extra_words):
    def make_pair(seed):
        prefix = prose(seed, 40)
        return (
            f"{prefix} {prose(seed + 1_000, 20)}",
            f"{prefix} {prose(seed + 2_000, extra_words)}",
        )

    texts = list(map(make_pair, range(400)))
    pairs_df = create_small_df(spark, texts, "part string, whole string")
    for column in pairs_df.columns:
        pairs_df = sketch_documents(pairs_df, text=column, sketch=column)
    means = (
        avg(metric(pairs_df.part, pairs_df.whole))
        for metric in (containment, resemblance)
    )
    mean_containment, mean_jaccard = pairs_df.select(*means).first()
    shingle_sets = [(shingles(part), shingles(whole)) for part, whole in texts]
    assert mean_containment == pytest.approx(
        fmean(len(a & b) / len(a) for a, b in shingle_sets), rel=0.06
    )
    assert mean_jaccard == pytest.approx(
        fmean(len(a & b) / len(a | b) for a, b in shingle_sets), rel=0.06
    )


def test_estimates_containment_of_excerpt_in_long_document(spark):
    document = prose(1, 300_000)
    excerpt = " ".join([*document.split()[-1_500:], prose(2, 500)])
    exact_containment = len(shingles(excerpt) & shingles(document)) / len(
        shingles(excerpt)
    )
    containment_score, jaccard_score = compare_pair(
        spark, excerpt, document, containment, resemblance
    )
    assert containment_score == pytest.approx(exact_containment, abs=0.08)
    assert jaccard_score < 0.01


def test_similarity_of_identical_and_empty_sketches(spark):
    assert compare_pair(
        spark, prose(3), f" {prose(3)}\n", containment, resemblance
    ) == (1, 1)
    assert compare_pair(spark, prose(3), None, containment, resemblance) == (0, 0)
    assert compare_pair(spark, "", None, containment, resemblance) == (None, 1)


def test_merged_partial_sketches_equal_full_document_sketch(spark):
    words = prose(4, 2_000).split()
    parts = " ".join(words[:704]), " ".join(words[700:])
    full_sketch = (
        sketch_documents(make_documents(spark, [" ".join(words)])).first().sketch
    )
    assert compare_pair(spark, *parts, fingerprints.merged)[0] == full_sketch
    merged_df = merge_sketches(
        sketch_documents(make_documents(spark, [*parts, None])), by=["lang"]
    )
    assert sorted(row.hash for row in merged_df.collect()) == full_sketch


def test_estimates_containment_in_collection(either_spark):
    reference_texts = [prose(seed, 1_000) for seed in range(5)]
    collection_df = merge_sketches(
        sketch_documents(make_documents(either_spark, reference_texts))
    )
    texts = [
        reference_texts[0],
        f"{reference_texts[1]} {prose(9, 1_000)}",
        prose(10, 1_000),
        None,
    ]
    sketches_df = sketch_documents(make_documents(either_spark, texts))
    results = collect_by_key(
        fingerprints.estimate_containment(sketches_df, collection_df)
    )
    estimates = [results[doc_id]["containment"] for doc_id in range(4)]
    assert estimates == [1, pytest.approx(0.5, abs=0.1), 0, None]


def test_handles_column_name_collisions_and_empty_input_without_python_udfs(spark):
    docs = corpora.with_clashing_columns(make_documents(spark, [prose(5)]), "sketch")
    sketches_df = sketch_documents(docs)
    row = collect_by_key(
        sketches_df.withColumn("hex", fingerprints.sketch_to_hex(col("sketch")))
    )[0]
    assert row["hex"] == ",".join(f"{value:016x}" for value in row["sketch"])
    assert corpora.keeps_clashing_columns(row) and corpora.has_no_python_nodes(
        sketches_df
    )
    assert sketch_documents(make_documents(spark, [])).collect() == []
