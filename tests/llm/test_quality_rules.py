"""Test repetition metrics against reference n-gram counts, and the resulting filter decisions."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfgate.llm.quality_rules import QualityLimits, evaluate_quality
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose, collect_by_key

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    word_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())

    def find_repeat_positions(size, include_first):
        ngrams = list(zip(*(words[shift:] for shift in range(size))))
        counts = Counter(ngrams)
        first_index = {ngram: n for n, ngram in reversed(list(enumerate(ngrams)))}
        starts = (
            n
            for n, g in enumerate(ngrams)
            if (counts[g] > 1 if include_first else first_index[g] < n)
        )
        return {position for start in starts for position in range(start, start + size)}

    def count_top_ngram_chars(size):
        starts_by_ngram = defaultdict(list)
        for start, ngram in enumerate(zip(*(words[shift:] for shift in range(size)))):
            starts_by_ngram[ngram].append(start)
        position_sets = (
            {n + k for n in starts[1:] for k in range(size)}
            for starts in starts_by_ngram.values()
        )
        return max(
            (sum(len(words[n]) for n in positions) for positions in position_sets),
            default=0,
        )

    runs = (run[0] for word in words for run in re.finditer(r"(?s)(.)\1{2,}", word))
    return {
        **{
            f"top_coverage_{size}": count_top_ngram_chars(size) / max(word_chars, 1)
            for size in (2, 3, 4)
        },
        "run_coverage": sum(map(len, runs)) / max(word_chars, 1),
        "top_word_share": (max(Counter(words).values(), default=1) - 1)
        / max(len(words), 1),
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeat_positions(3, True)),
        "line_coverage": len("".join(WORD_PATTERN.findall(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    } | {
        f"ngram_coverage_{size}": sum(
            len(words[n]) for n in find_repeat_positions(size, False)
        )
        / max(word_chars, 1)
        for size in range(5, 11)
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "a b a b c d e f ",
        "😀😀",
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 30_000) * 2]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    results = collect_by_key(evaluate_quality(make_documents(spark, texts)))
    for doc_id, expected in enumerate(map(by_hand, texts)):
        assert {
            metric: results[doc_id][metric] for metric in expected
        } == pytest.approx(expected)


def test_reports_first_failed_rule(spark):
    line = prose(2, 60)
    phrase = prose(3, 50)
    title = prose(4, 9)
    cases = [
        (prose(5), None),
        (f"{title}\n{prose(6, 45)}\n{title}", None),
        (None, "n_words"),
        (prose(7, 49), "n_words"),
        ("buy now " * 50, "n_repeat_words"),
        (f"{line}\n{prose(8, 140)}\n{line}", "line_coverage"),
        (f"{phrase} {prose(9, 140)} {phrase}", "ngram_coverage_5"),
        (
            " ".join(f"cheap watches {prose(seed, 3)}" for seed in range(40)),
            "top_coverage_2",
        ),
        (prose(10).replace(" ", "### "), "run_coverage"),
        (" | ".join(f"page{number}" for number in range(60)), "top_word_share"),
        (f"{title}\n{'=' * 72}\n{prose(12, 50)}...", None),
    ]
    results = collect_by_key(
        evaluate_quality(make_documents(spark, [text for text, _ in cases]))
    )
    for doc_id, (_, rule) in enumerate(cases):
        assert results[doc_id]["failed_rule"] == rule
        assert results[doc_id]["kept"] == (rule is None)
        assert results[doc_id]["base_failed"] == (rule in ("n_words", "n_repeat_words"))


def test_detects_repetition_at_end_of_long_document(spark):
    unique_words = " ".join(f"w{number}" for number in range(600_000))
    results = collect_by_key(
        evaluate_quality(
            make_documents(spark, [unique_words, unique_words + " spam" * 300_000])
        )
    )
    assert (results[0]["kept"], results[0]["n_repeat_words"]) == (True, 0)
    assert (results[1]["kept"], results[1]["n_repeat_words"]) == (False, 300_000)


def test_handles_custom_limits_column_name_collisions_and_empty_input(spark):
    docs = corpora.with_clashing_columns(
        make_documents(spark, ["x y z x y"]), "kept", "n_words"
    )
    limits = QualityLimits(min_words=1, max_ngram_coverage={2: 0.3}, harmless_chars=0)
    row = collect_by_key(evaluate_quality(docs, limits))[0]
    assert (row["n_words"], row["failed_rule"], row["kept"]) == (
        5,
        "ngram_coverage_2",
        False,
    )
    assert corpora.keeps_clashing_columns(row)
    assert evaluate_quality(make_documents(spark, [])).collect() == []
