"""Language identification by word-first backoff (Jauhiainen, Linden and Jauhiainen 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary word backs off to the mean score of its known character n-grams, using the largest
n with a match. The predicted language is the one with the highest sum of word scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from shelfgate.llm.columns import sanitize_text, with_struct_fields
from shelfgate.llm.sampling import balanced_sample
from shelfgate.llm.workers import kernel_column, sizes_to_offsets

UNDETERMINED = "und"
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Each feature is prefixed with its backoff level: this marker for a whole word, or n for an n-gram.
_WHOLE_WORD = "w"
_STRINGS = pa.list_(pa.string())


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram weights in CSR layout: (language, weight) entries start at `offsets[row]`.

    Each weight in `entry_credits` is the feature's log frequency in the language minus the log
    frequency assigned to an unseen feature.
    """

    languages: list[str]
    longest_ngram: int
    rows: dict[str, int]
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_credits: np.ndarray


def fit_languages(
    docs: DataFrame,
    sample_bytes: int = 16 * 1024 * 1024,
    longest_ngram: int = 4,
    language: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a language identification model on a sample of the labeled documents.

    The sample contains at most `sample_bytes` of whole texts, balanced across languages. This also
    bounds the model size, since every word and n-gram in the sample is kept.
    """
    if not 1 <= longest_ngram <= 9:
        raise ValueError("longest_ngram must be from 1 to 9")
    array_column = partial(
        kernel_column, docs.sparkSession, result_type="array<string>"
    )
    examples = docs.select(col(language).cast("string"), sanitize_text(text)).toDF(
        "label", "text"
    )
    sample = balanced_sample(examples.dropna(), sample_bytes)
    words = sample.select(
        "label", explode(array_column(_tokenize, col("text"))).alias("word")
    )
    features = array_column(
        partial(_extract_features, longest=longest_ngram), col("word")
    )
    word_features = (
        words.groupBy("label", "word").count().withColumn("feature", explode(features))
    )
    counts = word_features.groupBy("feature", "label").agg(
        F.sum("count").alias("count")
    )
    return _build_model(counts.toArrow().to_pandas(), longest_ngram)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language as `lang_pred` and its confidence (0 to 1) as `lang_score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties, such as a text in an unknown script, resolve to the language that sorts first.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        return _identify_batch(texts, broadcast_model.value)

    ddl = "lang_pred string, lang_score double"
    return with_struct_fields(
        docs, kernel_column(spark, identify, sanitize_text(text), ddl)
    )


def _build_model(counts: pd.DataFrame, longest_ngram: int) -> LanguageModel:
    counts = counts.sort_values(["feature", "label"]).assign(
        level=lambda c: c.feature.str[:1]
    )
    totals = counts.groupby(["level", "label"])["count"].transform("sum")
    # Smoothing: unseen features get a pseudocount of 0.5 in the language with the most text.
    unseen_freq = 0.5 / totals.groupby(counts.level).transform("max")
    weights = np.log(counts["count"] / totals / unseen_freq).to_numpy()
    rows, features = pd.factorize(counts.feature)
    entry_languages, languages = pd.factorize(counts.label, sort=True)
    feature_to_row = {feature: row for row, feature in enumerate(features)}
    csr_arrays = sizes_to_offsets(np.bincount(rows)), entry_languages, weights
    return LanguageModel(list(languages), longest_ngram, feature_to_row, *csr_arrays)


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = _tokenize(texts)
    word_counts = words.value_lengths().to_numpy()
    encoded = words.flatten().dictionary_encode()
    predicted = np.full(len(texts), UNDETERMINED, object)
    confidence = np.zeros(len(texts))
    if model.languages:
        text_ids = np.repeat(np.arange(len(texts)), word_counts)
        word_ids = encoded.indices.to_numpy()
        word_scores = _score_words(encoded.dictionary.to_numpy(False), model)
        scores = np.array(
            [np.bincount(text_ids, row[word_ids], len(texts)) for row in word_scores]
        )
        scores = scores[:, word_counts > 0].round(6)
        has_words = word_counts > 0
        predicted[has_words] = np.array(model.languages, object)[scores.argmax(axis=0)]
        # Words are far from independent, so use sqrt(word count) as the softmax temperature.
        odds = np.exp((scores - scores.max(axis=0)) / np.sqrt(word_counts[has_words]))
        confidence[has_words] = 1 / odds.sum(axis=0)
    columns = {"lang_pred": pa.array(predicted, pa.string()), "lang_score": confidence}
    return pa.record_batch(columns).to_struct_array()


def _score_words(words: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return a (language, word) matrix with the mean weight of each word's matched features."""
    rows_per_word = [_lookup_with_backoff(word, model) for word in words]
    feature_counts = np.fromiter(map(len, rows_per_word), np.int64, len(rows_per_word))
    rows = np.fromiter(chain.from_iterable(rows_per_word), np.int64)
    starts = model.offsets[rows]
    lengths = model.offsets[rows + 1] - starts
    entries = np.repeat(starts - sizes_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )
    word_ids = np.repeat(np.repeat(np.arange(len(words)), feature_counts), lengths)
    scores = np.zeros((len(model.languages), len(words)))
    contributions = model.entry_credits[entries] / feature_counts[word_ids]
    np.add.at(scores, (model.entry_languages[entries], word_ids), contributions)
    return scores


def _lookup_with_backoff(word: str, model: LanguageModel) -> list[int]:
    """Return the word's row index, backing off to the indices of its longest known n-grams."""
    if (row := model.rows.get(_WHOLE_WORD + word)) is not None:
        return [row]
    for size in range(model.longest_ngram, 0, -1):
        if rows := [
            row for row in map(model.rows.get, _ngrams(word, size)) if row is not None
        ]:
            return rows
    return []


def _tokenize(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_WORD.findall(text.lower()) for text in texts.to_pylist()], _STRINGS
    )


def _extract_features(words: pa.Array, longest: int) -> pa.Array:
    def featurize(word: str) -> list[str]:
        ngrams = (_ngrams(word, size) for size in range(1, longest + 1))
        return [_WHOLE_WORD + word, *chain.from_iterable(ngrams)]

    return pa.array(map(featurize, words.to_pylist()), _STRINGS)


def _ngrams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return [
        f"{size}{padded[start : start + size]}"
        for start in range(len(padded) - size + 1)
    ]
