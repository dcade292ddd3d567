"""Test language identification on held-out data and against a per-word reference scorer."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from shelfgate.llm.language_id import fit_languages, identify_languages
from shelfgate.llm.queries import language_predictions
from shelfgate.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    collect_by_key,
)

TRAINING_SAMPLES = [
    (prose(seed, 40, language), language) for language in SYLLABLES for seed in range(9)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("never learned", None),
        ("123", "dd"),
        *TRAINING_SAMPLES[:3],
    ]
    return fit_languages(
        create_small_df(
            spark, TRAINING_SAMPLES + edge_cases, "text string, lang string"
        )
    )


def extract_features(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[n : n + size] for n in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def test_scores_match_reference_backoff_model(spark, model):
    counts = {
        size: {language: Counter() for language in SYLLABLES}
        for size in (0, 4, 3, 2, 1)
    }
    for text, language in TRAINING_SAMPLES:
        for size in counts:
            counts[size][language].update(
                f for word in text.split() for f in extract_features(word, size)
            )

    def log_frequency(word, language):
        for size, counters in counts.items():
            if features := [
                f
                for f in extract_features(word, size)
                if any(f in c for c in counters.values())
            ]:
                lang_counts, unseen_prob = counters[language], 0.5 / max(
                    c.total() for c in counters.values()
                )
                return sum(
                    math.log(lang_counts[f] / lang_counts.total() or unseen_prob)
                    for f in features
                ) / len(features)
        return 0

    texts = [
        "ka",
        "karikarikarika",
        "xschungx",
        "zçz",
        "ka ber",
        "Ber, ment! kakakakakaka ж",
        "ж",
    ]
    results = collect_by_key(identify_languages(make_documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        words = [word.strip(",!") for word in text.lower().split()]
        log_scores = {
            lang: sum(log_frequency(word, lang) for word in words) for lang in SYLLABLES
        }
        weights = [
            math.exp(score / math.sqrt(len(words))) for score in log_scores.values()
        ]
        assert results[doc_id]["lang_pred"] == max(log_scores, key=log_scores.get)
        assert results[doc_id]["lang_score"] == pytest.approx(
            max(weights) / sum(weights), abs=1e-5
        )


def test_prediction_uses_full_text_of_long_documents(spark, model):
    texts = [f"{prose(1, 100_000, 'aa')} {prose(2, 300_000, 'bb')}", "eau" * 200_000]
    predictions_df = identify_languages(make_documents(spark, texts), model).orderBy(
        "doc_id"
    )
    assert [row.lang_pred for row in predictions_df.select("lang_pred").collect()] == [
        "bb",
        "cc",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = corpora.with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "lang_pred"
    )
    results = collect_by_key(identify_languages(docs, model))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        if any(map(str.isalpha, text or "")):
            assert (
                results[doc_id]["lang_pred"] in SYLLABLES
                and 0 < results[doc_id]["lang_score"] <= 1
            )
        else:
            assert (results[doc_id]["lang_pred"], results[doc_id]["lang_score"]) == (
                "und",
                0,
            )
    assert corpora.keeps_clashing_columns(results[0])
    assert (
        identify_languages(make_documents(spark, [None]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    predictions_df = identify_languages(
        make_documents(spark, ["words"]), fit_languages(make_documents(spark, []))
    )
    assert predictions_df.select("lang_pred", "lang_score").collect() == [("und", 0)]


def test_held_out_accuracy_on_generated_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    docs = spark.read.parquet(str(corpus_dir / "documents.parquet"))
    held_out_df = (
        language_predictions(spark, str(corpus_dir))
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out_df.select(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )
