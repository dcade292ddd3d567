"""Test the toxicity classifier on held-out data and edge-case input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfgate.llm.queries import toxicity_scores
from shelfgate.llm.toxicity import fit_toxicity, score_toxicity
from shelfgate.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    insulting,
    prose,
    collect_by_key,
)

LABELS_DDL = "doc_id bigint, toxic int"


def make_labelled_corpus(spark):
    texts = [prose(seed) if seed % 5 else insulting(seed) for seed in range(300)]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(300 + len(EDGE_CASE_TEXTS))
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (5, 1), (9_999, 1)]
    return make_documents(spark, texts + EDGE_CASE_TEXTS), create_small_df(
        spark, labels + edge_case_labels, LABELS_DDL
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_labelled_corpus(spark))


def test_classifies_unseen_texts(spark, model):
    texts = [
        (insulting if seed % 2 else prose)(seed, seed - 990)
        for seed in range(1_000, 1_400)
    ]
    results = collect_by_key(score_toxicity(make_documents(spark, texts), model))
    assert sum(
        row["is_toxic"] == doc_id % 2 for doc_id, row in results.items()
    ) >= 0.97 * len(texts)


def test_detects_toxic_passage_regardless_of_position_case_and_punctuation(
    spark, model
):
    long_text = prose(1, 400_000)
    passage = insulting(2)
    quoted = " ".join(f"“{word.upper()}”!" for word in passage.split())
    texts = [long_text, f"{long_text} {passage}", f"{passage} {long_text}", quoted]
    results = collect_by_key(
        score_toxicity(make_documents(spark, texts), model).drop("text")
    )
    assert [results[doc_id]["is_toxic"] for doc_id in range(4)] == [
        False,
        True,
        True,
        True,
    ]


def test_short_unambiguous_insult_scores_higher_than_longer_ambiguous_word(spark):
    def make_text_with(word, seed, occurrences):
        parts = (
            prose(seed * 10 + part, 120 // (occurrences + 1))
            for part in range(occurrences + 1)
        )
        return f" {word} ".join(parts)

    # Both words are made up for the test.
    toxic_texts = [make_text_with("grub", seed, 2) for seed in range(120)]
    toxic_texts += [make_text_with("wuzzlefy", seed, 6) for seed in range(120, 160)]
    clean_texts = [
        make_text_with("wuzzlefy", seed, int(seed % 8 == 0)) for seed in range(160, 800)
    ]
    labels_df = create_small_df(
        spark, [(doc_id, int(doc_id < 160)) for doc_id in range(800)], LABELS_DDL
    )
    custom_model = fit_toxicity(
        make_documents(spark, toxic_texts + clean_texts), labels_df
    )
    texts = [
        make_text_with("grub", 900, 1),
        make_text_with("wuzzlefy", 901, 1),
        make_text_with("wuzzlefy", 902, 6),
    ]
    results = collect_by_key(score_toxicity(make_documents(spark, texts), custom_model))
    assert results[0]["toxicity"] > results[1]["toxicity"]
    assert [results[doc_id]["is_toxic"] for doc_id in (1, 2)] == [False, True]


def test_detects_insults_of_three_letters_or_fewer(spark):
    def make_text_with(word, seed):
        words = prose(seed, 60).split()
        words[seed % 20 :: 20] = [word] * 3
        return " ".join(words)

    # The insults, and the harmless words that resemble them, are made up for the test.
    insults = ["zug", "qx", "j"]
    harmless = ["zugi", "zu", "qxa", "ja"]
    texts = [
        make_text_with(insults[seed % 3], seed) if seed < 90 else prose(seed)
        for seed in range(300)
    ]
    labels_df = create_small_df(
        spark, [(doc_id, int(doc_id < 90)) for doc_id in range(300)], LABELS_DDL
    )
    custom_model = fit_toxicity(make_documents(spark, texts), labels_df)
    cases = [
        (word, seed) for word in insults + harmless for seed in range(1_000, 1_020)
    ]
    results = collect_by_key(
        score_toxicity(
            make_documents(spark, [make_text_with(*case) for case in cases]),
            custom_model,
        )
    )
    flagged_words = [
        word for doc_id, (word, _) in enumerate(cases) if results[doc_id]["is_toxic"]
    ]
    assert flagged_words == [word for word, _ in cases if word in insults]


def test_edge_case_rows_are_non_toxic(spark, model):
    docs = corpora.with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2), "toxicity"
    )
    results = collect_by_key(score_toxicity(docs, model))
    assert len(results) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row["toxicity"] < 0.5 and not row["is_toxic"] for row in results.values()
    )
    assert corpora.keeps_clashing_columns(results[0])
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    spark_at_scale, model
):
    assert fit_toxicity(*make_labelled_corpus(spark_at_scale)) == model


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(1, 1)]], ids=["none", "ordinary", "toxic"]
)
def test_predicts_non_toxic_when_training_data_is_missing_a_class(spark, labels):
    docs = make_documents(spark, [prose(0), insulting(1), None])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, create_small_df(spark, labels, LABELS_DDL))
    )
    assert scored_df.select("toxicity", "is_toxic").collect() == [(0.0, False)] * 3


def test_held_out_precision_and_recall_on_generated_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    labels_df = spark.read.parquet(str(corpus_dir / "labels.parquet"))
    held_out_df = (
        toxicity_scores(spark, str(corpus_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives = F.sum(col("toxic") * col("predicted"))
    precision, recall = held_out_df.select(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision > 0.9 and recall > 0.85
