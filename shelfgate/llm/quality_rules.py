"""Repetition-based quality filters for documents.

Rolling hashes find the word n-grams that occur more than once in a text. An n-gram can repeat only
if its first n - 1 words do, so each pass extends only the repeated (n - 1)-grams, and ordinary
prose costs little more than one pass. Menus and symbol spam repeat no long n-grams, so they are
detected by the coverage of the most frequent short n-gram or of single-character runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

from shelfgate.llm.columns import sanitize_text, with_struct_fields
from shelfgate.llm.workers import kernel_column, sizes_to_offsets

_SYMBOLS = r"[#*$%&|<>]"
_WHITE_SPACE = list(b" \t\n\x0b\x0c\r")
_REPEAT_WINDOW, _SHORTEST_RUN = 3, 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Maximum fraction of characters in the most frequent n-gram and in all duplicate n-grams, keyed by n
# (Rae et al. 2021, table A1).
_TOP_NGRAM_THRESHOLDS = {2: 0.20, 3: 0.18, 4: 0.16}
_DUPLICATE_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityLimits:
    """Repetition thresholds for a document. Coverage is a fraction of its word_chars.

    Repetition of up to `harmless_chars`, such as a title reused as a footer, passes all coverage limits.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=_DUPLICATE_NGRAM_THRESHOLDS.copy
    )
    max_top_coverage: Mapping[int, float] = field(
        default_factory=_TOP_NGRAM_THRESHOLDS.copy
    )
    max_run_coverage: float = 0.20
    max_top_word_share: float = 0.30
    harmless_chars: int = 100

    def coverages(self) -> dict[str, float]:
        """Return the coverage thresholds by metric name, in evaluation order."""
        return {
            "line_coverage": self.max_line_coverage,
            **{
                f"ngram_coverage_{n}": limit
                for n, limit in sorted(self.max_ngram_coverage.items())
            },
            **{
                f"top_coverage_{n}": limit
                for n, limit in sorted(self.max_top_coverage.items())
            },
            "run_coverage": self.max_run_coverage,
        }


def evaluate_quality(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), text: str = "text"
) -> DataFrame:
    """Compute repetition metrics for each text and check them against `limits`. Adds these columns:

    - n_words, word_chars, n_symbols: counts of words (split on ASCII whitespace), their code
      points, and the characters in `#*$%&|<>`.
    - n_dup_lines: non-blank lines that duplicate an earlier line.
    - n_repeat_words: words in repeated 3-word windows, including the first occurrence.
    - line_coverage, ngram_coverage_<n>: the fraction of word_chars in second and later
      occurrences of a line or an n-gram. Overlaps count once.
    - top_coverage_<n>: the same for the single n-gram whose later occurrences cover the most.
    - run_coverage: the fraction of word_chars in runs of three or more identical characters.
    - top_word_share: the fraction of words that are later occurrences of the most frequent word.
    - base_failed: whether there are too few words, or too many words in repeated windows.
    - failed_rule: the first rule that the text fails, or null; kept: whether it passes all rules.

    A null or blank text gets zero for every metric and is rejected as too short.
    """
    thresholds = limits.coverages()
    types = dict.fromkeys(_COUNT_COLUMNS, "bigint") | dict.fromkeys(
        [*thresholds, "top_word_share"], "double"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    kernel = partial(_measure_repetition, limits=limits)
    metrics_df = with_struct_fields(
        docs, kernel_column(docs.sparkSession, kernel, sanitize_text(text), schema)
    )

    too_short = col("n_words") < limits.min_words
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    violations = {"n_words": too_short, "n_repeat_words": too_repetitive}
    tolerance = try_divide(lit(limits.harmless_chars), "word_chars")
    violations |= {
        name: col(name) > greatest(lit(thresholds[name]), tolerance)
        for name in thresholds
    }
    violations["top_word_share"] = col("top_word_share") > limits.max_top_word_share
    failed_rule = coalesce(
        *(when(condition, name) for name, condition in violations.items())
    )
    flags = {"base_failed": too_short | too_repetitive, "kept": failed_rule.isNull()}
    return metrics_df.withColumns(flags | {"failed_rule": failed_rule})


def _measure_repetition(texts: pa.Array, limits: QualityLimits) -> pa.Array:
    lines, line_to_text = _flatten_strings(pc.split_pattern(texts, "\n"))
    words, word_to_line = _flatten_strings(pc.ascii_split_whitespace(lines))
    word_to_text = line_to_text[word_to_line]
    word_lengths = pc.utf8_length(words).to_numpy()
    char_offsets = sizes_to_offsets(word_lengths)

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def max_per_text(
        starts: np.ndarray, hashes: np.ndarray, weights: np.ndarray | None = None
    ):
        ngram_ids = pd.factorize(hashes)[0]
        maxima = np.zeros(len(texts), np.int64)
        np.maximum.at(
            maxima,
            word_to_text[starts],
            np.bincount(ngram_ids, weights).astype(int)[ngram_ids],
        )
        return maxima

    line_chars = np.bincount(word_to_line, word_lengths, len(lines))
    is_dup_line = _duplicated(_factorize_per_text(lines, line_to_text)) & (
        line_chars > 0
    )
    word_chars = sum_per_text(word_to_text, word_lengths)
    counts = {
        "n_words": sum_per_text(word_to_text),
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, _SYMBOLS).cast(pa.int64()),
        "n_dup_lines": sum_per_text(line_to_text[is_dup_line]),
    }
    covered_chars = {
        "line_coverage": sum_per_text(
            line_to_text[is_dup_line], line_chars[is_dup_line]
        )
    }

    word_hashes = pd.util.hash_array(_factorize_per_text(words, word_to_text))
    text_ends = np.cumsum(counts["n_words"])[word_to_text]
    max_ngram_size = max(
        [_REPEAT_WINDOW, *limits.max_ngram_coverage, *limits.max_top_coverage]
    )
    for size, starts, hashes in _find_repeated_ngrams(
        word_hashes, text_ends, max_ngram_size
    ):
        if size == _REPEAT_WINDOW:
            span_starts, span_ends = _trim_overlaps(starts, size)
            counts["n_repeat_words"] = sum_per_text(
                word_to_text[span_starts], span_ends - span_starts
            )
        is_duplicate = _duplicated(hashes)
        starts, hashes = starts[is_duplicate], hashes[is_duplicate]
        if size == 1:
            top_word_repeats = max_per_text(starts, hashes)
        if size in limits.max_ngram_coverage:
            span_starts, span_ends = _trim_overlaps(starts, size)
            span_chars = char_offsets[span_ends] - char_offsets[span_starts]
            covered_chars[f"ngram_coverage_{size}"] = sum_per_text(
                word_to_text[starts], span_chars
            )
        if size in limits.max_top_coverage:
            span_starts, span_ends = _trim_overlaps_per_hash(starts, hashes, size)
            span_chars = char_offsets[span_ends] - char_offsets[span_starts]
            covered_chars[f"top_coverage_{size}"] = max_per_text(
                starts, hashes, span_chars
            )
    covered_chars["run_coverage"] = sum_per_text(*_find_character_runs(texts))
    fractions = {
        name: covered_chars[name] / np.maximum(word_chars, 1)
        for name in limits.coverages()
    }
    fractions["top_word_share"] = top_word_repeats / np.maximum(counts["n_words"], 1)
    return pa.record_batch(counts | fractions).to_struct_array()


def _find_character_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split single-character runs into disjoint spans and return each span's text index and length."""
    codepoints = np.frombuffer(" ".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    starts = np.flatnonzero(
        (codepoints[:-2] == codepoints[1:-1]) & (codepoints[:-2] == codepoints[2:])
    )
    span_starts, span_ends = _trim_overlaps(
        starts[~np.isin(codepoints[starts], _WHITE_SPACE)], _SHORTEST_RUN
    )
    text_ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1)
    return np.searchsorted(text_ends, span_starts, "right"), span_ends - span_starts


def _find_repeated_ngrams(
    word_hashes: np.ndarray, text_ends: np.ndarray, longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, starts, hashes) of the n-grams that repeat within a text, for n up to `longest`."""
    starts = np.arange(len(word_hashes))
    hashes = np.zeros_like(word_hashes)
    for size in range(1, longest + 1):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _ROLLING_HASH_BASE + word_hashes[starts + size - 1]
        is_repeated = _duplicated(hashes, keep=False)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield size, starts, hashes


def _flatten_strings(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty strings with their parent list indices."""
    items = lists.flatten()
    non_empty = pc.greater(pc.binary_length(items), 0)
    return (
        items.filter(non_empty),
        pc.list_parent_indices(lists).filter(non_empty).to_numpy(),
    )


def _factorize_per_text(strings: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Encode each distinct (text index, string) pair as a unique integer."""
    return text_indices << 32 | strings.dictionary_encode().indices.to_numpy()


def _duplicated(values: np.ndarray, keep: str | bool = "first") -> np.ndarray:
    return pd.Series(values).duplicated(keep).to_numpy()


def _trim_overlaps(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Trim sorted windows so that each starts at or after the end of the previous one."""
    ends = starts + size
    return np.maximum(starts, np.concatenate([[0], ends])[:-1]), ends


def _trim_overlaps_per_hash(
    starts: np.ndarray, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_trim_overlaps`, but only between windows with the same hash."""
    ends = starts + size
    return (
        np.maximum(
            starts, pd.Series(ends).groupby(hashes).shift(fill_value=0).to_numpy()
        ),
        ends,
    )
