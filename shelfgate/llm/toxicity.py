"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on non-toxic text and one on toxic text. Every window of a
document is compressed with both, and its gain is the number of bytes the toxic dictionary saves.

Toxic documents consist mostly of non-toxic words, so naively trained dictionaries differ more by
chance than by toxicity. Three steps remove that noise. The toxic dictionary is trained on the words
that distinguish toxic documents. It also includes the non-toxic dictionary's content, so that a
non-toxic window compresses to the same size with both. Finally, bytes are re-encoded so that a match
must begin at the start of a word, which suits space-delimited languages.

A short, explicit insult saves no more bytes than a chance match with a weakly toxic word. Toxic
dictionaries therefore come in increasingly strict grades, and a window with a gain at one grade is
tested at the next. Its weight depends on the strictest grade with a gain and the size of that gain.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    asinh,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    try_divide,
    xxhash64,
)

from shelfgate.llm.calibration import Calibration, calibrate
from shelfgate.llm.columns import let, record, sanitize_text, with_struct_fields
from shelfgate.llm.fingerprints import SketchScaling, sketch_documents
from shelfgate.llm.sampling import balanced_sample
from shelfgate.llm.workers import kernel_column, sizes_to_offsets
from shelfgate.operators.frames import union_all
from shelfgate.operators.joins import join_dimension
from shelfgate.sizes import fits_broadcast
from shelfgate.workspace import materialize

_ASCII_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_OTHER_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")
_STEM_LENGTHS = range(4, 11)
# Thresholds for a stem: the toxic to non-toxic frequency ratio per grade, and the G statistic.
_GRADE_RATIOS, _MARKED_G = (8, 64, 512), 25
_NON_TOXIC_BYTES = 8 * 1024
_TOP_GAIN, _EVIDENCE_STEP = 16, 0.01
# Neither byte occurs in encoded text. The run makes every window compressible: zstandard would
# otherwise store it uncompressed, hiding small gains.
_FILLER, _RUN = b"\xff", b"\xfe" * 32
# Hash chains find matches of at least `min_match` bytes that the fastest strategy can miss.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 4,
    "chain_log": 16,
    "hash_log": 18,
    "window_log": 20,
}
# A word plus its trailing space must reach `min_match`: the previous match may consume the leading one.
_WORD_BYTES = _ZSTD_PARAMS["min_match"] - 1
_PADDING = b"_"


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, log-odds weights per (grade, gain), and the decision threshold."""

    ordinary: bytes
    toxic: tuple[bytes, ...]
    window_words: int
    gain_weights: tuple[float, ...] = ()
    calibration: Calibration = Calibration()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 16 * 1024 * 1024,
    dictionary_bytes: int = 32 * 1024,
    window_words: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on the documents whose `key` has a `toxic` value, 0 or 1, in `labels`.

    The dictionaries are trained on a sample of at most `sample_rows` labels and `sample_bytes` of
    whole texts, half per class. The weights and threshold are fitted on all labelled documents.
    Null labels and keys are ignored, and a key with conflicting labels counts as toxic. Without
    examples of both classes, the model classifies everything as non-toxic.
    """
    spark = docs.sparkSession
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    valid_labels = labels.select(
        col(key).alias("key"), col("toxic").cast("boolean")
    ).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("key").agg(F.max("toxic").alias("label"))
    )
    class_dfs = (valid_labels.where(col("label") == label) for label in (False, True))
    sampled_labels = union_all(
        df.orderBy(xxhash64("key")).limit(sample_rows // 2) for df in class_dfs
    )
    examples = materialize(
        texts.join(broadcast(sampled_labels), "key").drop("key").distinct()
    )
    sample = materialize(
        _deduplicate_by_minhash(balanced_sample(examples, sample_bytes))
    )
    model = ToxicityModel(*_train_dictionaries(sample, dictionary_bytes), window_words)

    # Join the labels to the gains (one byte per window) to avoid shuffling the texts.
    if fits_broadcast(valid_labels):
        texts = texts.join(broadcast(valid_labels), "key", "left_semi")
    gains = texts.select(
        "key", _compression_gains(spark, model, col("text")).alias("gains")
    )
    labelled_gains = materialize(
        join_dimension(gains, valid_labels, "key", keys_like=texts).drop("key")
    )
    weights = _fit_gain_weights(labelled_gains)
    scored_df = labelled_gains.select(
        "label", _aggregate_log_odds(col("gains"), weights).alias("score")
    )
    fitted = calibrate(scored_df, _EVIDENCE_STEP)
    # Require positive evidence for a toxic prediction, regardless of the class prior.
    calibration = replace(fitted, threshold=max(fitted.threshold, _EVIDENCE_STEP))
    return replace(model, gain_weights=weights, calibration=calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and an `is_toxic` flag for scores of at least 0.5.

    A text is scored both as a whole and by its most toxic run of windows, so a toxic passage is not
    diluted by long surrounding text. Null texts and texts without words are never toxic.
    """

    def build_prediction(score: Column) -> Column:
        return record(toxicity=score, is_toxic=score >= 0.5)

    raw_score = _aggregate_log_odds(
        _compression_gains(docs.sparkSession, model, sanitize_text(text)),
        model.gain_weights,
    )
    return with_struct_fields(
        docs, let(model.calibration.probability(raw_score), build_prediction)
    )


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, which near-duplicates usually share."""
    groups = sketch_documents(sample, SketchScaling(scale=1)).groupBy(
        "label", array_min("sketch")
    )
    return groups.agg(F.min("text").alias("text")).select("label", "text")


def _train_dictionaries(
    sample: DataFrame, size: int
) -> tuple[bytes, tuple[bytes, ...]]:
    """Train the non-toxic and toxic dictionaries, with their shared content at the same offset."""
    stem_ratios = _find_toxic_stems(sample, most=size // _STEM_LENGTHS.start)
    get_ratio = cache(
        lambda word: max(stem_ratios.get((word + b" ")[:n], 0) for n in _STEM_LENGTHS)
    )
    non_toxic_texts, toxic_words = [], []
    for label, text in sorted(sample.collect()):
        if label:
            toxic_words += sorted(filter(get_ratio, set(_tokenize(text))))
        else:
            # Exclude toxic words from the shared content, or every dictionary would compress them equally.
            non_toxic_texts.append(
                _encode_prefix_checksums(
                    _pad_words(list(filterfalse(get_ratio, _tokenize(text))))
                )
            )

    def train_grade(min_ratio: int) -> bytes:
        grade_words = (word for word in toxic_words if get_ratio(word) >= min_ratio)
        return _train_zstd_dictionary(
            [
                _encode_prefix_checksums(_pad_words([word])) + _FILLER
                for word in grade_words
            ],
            size,
        )

    shared = _train_zstd_dictionary(non_toxic_texts, _NON_TOXIC_BYTES)
    toxic_dicts = list(map(train_grade, _GRADE_RATIOS))
    width = 8 + max(map(len, toxic_dicts))
    return _FILLER * width + shared, tuple(
        content.rjust(width, _FILLER) + shared for content in toxic_dicts
    )


def _train_zstd_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary of `size` bytes, or return the concatenated samples if they fit."""
    data = b"".join(samples)
    if len(data) <= size:
        return data
    chunks = [data[start : start + 256] for start in range(0, len(data), 256)]
    return zstandard.train_dictionary(
        size, chunks, k=32, d=6, split_point=1.0
    ).as_bytes()


def _find_toxic_stems(sample: DataFrame, most: int) -> dict[bytes, float]:
    """Return up to `most` word prefixes overrepresented in toxic texts, with their frequency ratios.

    A word counts once per distinct pair of neighbours, so a repeated passage counts only once.
    """
    context_schema = "array<struct<word: binary, neighbours: bigint>>"
    contexts = inline(
        kernel_column(
            sample.sparkSession, _extract_word_contexts, col("text"), context_schema
        )
    )
    per_word = sample.select("label", contexts).distinct().groupBy("word")
    word_counts = per_word.agg(
        count_if("label").alias("toxic"), F.count("*").alias("all")
    )
    terminated_word = concat("word", lit(b" "))
    stems = array_distinct(
        array(*(terminated_word.substr(1, size) for size in _STEM_LENGTHS))
    )
    per_stem = word_counts.withColumn("stem", explode(stems)).groupBy("stem")
    stem_counts = materialize(
        per_stem.agg(*(F.sum(name).alias(name) for name in ("toxic", "all")))
    )
    toxic_rate = stem_counts.select(try_divide(F.sum("toxic"), F.sum("all"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return {}

    def compute_g_term(count: Column, expected_rate: float) -> Column:
        return coalesce(2 * count * log(count / (col("all") * expected_rate)), lit(0))

    n_toxic = col("toxic")
    n_non_toxic = col("all") - col("toxic")
    g_statistic = compute_g_term(n_toxic, toxic_rate) + compute_g_term(
        n_non_toxic, 1 - toxic_rate
    )
    overrepresented = n_toxic / toxic_rate > _GRADE_RATIOS[0] * n_non_toxic / (
        1 - toxic_rate
    )
    toxic_stems = stem_counts.where(
        overrepresented & (g_statistic > _MARKED_G)
    ).orderBy(g_statistic.desc(), "stem")
    # Add-one smoothing of the non-toxic count keeps merely rare stems out of the stricter grades.
    ratio = greatest(
        n_toxic / toxic_rate / ((n_non_toxic + 1) / (1 - toxic_rate)),
        lit(_GRADE_RATIOS[0]),
    )
    return {
        bytes(stem): stem_ratio
        for stem, stem_ratio in toxic_stems.select("stem", ratio).take(most)
    }


def _fit_gain_weights(labelled_gains: DataFrame) -> tuple[float, ...]:
    """Return the log-likelihood ratio per (grade, gain), constrained to be non-decreasing in both."""
    window_counts = (
        labelled_gains.select("label", explode("gains")).groupBy("label", "col").count()
    )
    counts = np.full((2, len(_GRADE_RATIOS) * (_TOP_GAIN + 1)), 0.5)
    for label, gain, count in window_counts.collect():
        counts[int(label), gain] += count
    non_toxic_logp, toxic_logp = np.log(counts / counts.sum(axis=1, keepdims=True))
    by_grade = np.maximum.accumulate(
        (toxic_logp - non_toxic_logp).reshape(-1, _TOP_GAIN + 1), axis=1
    )
    return tuple(np.maximum.accumulate(by_grade).ravel().tolist())


def _aggregate_log_odds(gains: Column, weights: tuple[float, ...]) -> Column:
    """Sum the weights of all windows or of the maximum subarray, whichever scores higher.

    The subarray is penalized for the number of possible start positions. Large sums are log-scaled.
    """

    def accumulate(acc: Column, gain: Column) -> Column:
        weight = lit(list(weights))[gain]
        run = greatest(acc.run + weight, lit(0.0))
        best = greatest(acc.best, run)
        total = acc.total + weight
        return record(run=run, best=best, total=total, windows=acc.windows + 1)

    def finalize(acc: Column) -> Column:
        return asinh(greatest(acc.total, acc.best - log1p(acc.windows)))

    initial = record(**dict.fromkeys(["run", "best", "total", "windows"], lit(0.0)))
    return aggregate(gains, initial, accumulate, finalize)


def _compression_gains(
    spark: SparkSession, model: ToxicityModel, text: Column
) -> Column:
    return kernel_column(
        spark, partial(_compute_window_gains, model=model), text, "array<tinyint>"
    )


def _compute_window_gains(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    """Return each text's window gains, encoded as grade * (_TOP_GAIN + 1) + bytes saved at that grade."""
    windows, window_counts = [], []
    for words in map(_tokenize, texts.to_pylist()):
        starts = range(0, len(words), model.window_words)
        windows += [
            _pad_words(words[start : start + model.window_words]) for start in starts
        ]
        window_counts.append(len(starts))
    encoded = _encode_prefix_checksums(b"".join(windows))
    offsets = sizes_to_offsets(list(map(len, windows))).tolist()
    windows = [encoded[start:stop] + _RUN for start, stop in zip(offsets, offsets[1:])]

    def get_compressed_sizes(dictionary: bytes, indices: np.ndarray) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                dictionary, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS),
        )
        selected = (windows[i] for i in indices.tolist())
        return np.fromiter(
            map(len, map(compressor.compress, selected)), np.int64, len(indices)
        )

    indices, gains = np.arange(len(windows)), np.zeros(len(windows), np.int8)
    baseline_sizes = get_compressed_sizes(model.ordinary, indices)
    for grade, dictionary in enumerate(model.toxic):
        bytes_saved = np.minimum(
            baseline_sizes[indices] - get_compressed_sizes(dictionary, indices),
            _TOP_GAIN,
        )
        indices = indices[bytes_saved > 0]
        gains[indices] = grade * (_TOP_GAIN + 1) + bytes_saved[bytes_saved > 0]
    return pa.ListArray.from_arrays(sizes_to_offsets(window_counts), gains)


def _tokenize(text: str) -> list[bytes]:
    cleaned = text if text.isascii() else _OTHER_PUNCTUATION.sub(" ", text)
    return cleaned.lower().encode().translate(_ASCII_PUNCTUATION).split()


def _extract_word_contexts(texts: pa.Array) -> pa.Array:
    def hash_contexts(words: list[bytes]) -> list[tuple[bytes, int]]:
        neighbours = map(b" ".join, zip([b"", *words], [*words[1:], b""]))
        return list(zip(words, map(zlib.crc32, neighbours)))

    context_type = pa.struct({"word": pa.binary(), "neighbours": pa.int64()})
    return pa.array(
        [hash_contexts(_tokenize(text)) for text in texts.to_pylist()],
        pa.list_(context_type),
    )


def _pad_words(words: list[bytes]) -> bytes:
    """Surround words with spaces, padding those that are too short to match on their own."""
    return b" %b " % b" ".join([word.ljust(_WORD_BYTES, _PADDING) for word in words])


def _encode_prefix_checksums(padded_text: bytes) -> bytes:
    """Replace each byte with a checksum of the word prefix ending there, and each space with zero."""
    data = np.frombuffer(padded_text, np.uint8)
    is_space = data == 32
    positions = np.arange(len(data), dtype=np.uint32)
    word_start = np.maximum.accumulate(positions * is_space)
    prefix_sums = np.cumsum(data * (2 * (positions - word_start) + 1), dtype=np.uint32)
    checksums = ((prefix_sums - prefix_sums[word_start]) % 251 + 1).astype(np.uint8)
    return (checksums * ~is_space).tobytes()
