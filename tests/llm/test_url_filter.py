"""Test URL rules on hand-written cases, and the Markov models against a Python reference."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shelfgate.llm.queries import URL_RULES
from shelfgate.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, classify_urls
from shelfgate.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import collect_by_key

RULES = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
TOPICS = {
    ALLOW: "news library science wiki recipes".split(),
    BLOCK: "casino xxx pills bets win".split(),
}


def make_pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id bigint, url string")


def make_urls(verdict, domain, count):
    rng = random.Random(domain)
    topic_samples = (rng.choices(TOPICS[verdict], k=3) for _ in range(count))
    return [
        f"https://{a}-{b}.{domain}/{c}/{rng.randrange(999)}"
        for a, b, c in topic_samples
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Com/x?y#z": ("a.com", "/x", "com/", ALLOW),
        "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://net/es/\nb://c": ("net", "/es/\nb://c", "net/es/", BLOCK),
        "http://a.net/es": ("a.net", "/es", None, None),
        "http://a.com?to=/en/": ("a.com", "", None, None),
        "http://a.com:80/": ("a.com:80", "/", None, None),
        "http://É.ORG/": ("É.org", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    results = collect_by_key(
        apply_rules(make_pages(spark, cases), URL_RULES).drop("page_id"), "url"
    )
    assert {url: tuple(row.values())[1:] for url, row in results.items()} == cases


def test_scores_match_reference_witten_bell_smoothing(either_spark):
    urls_by_verdict = {
        rule.verdict: make_urls(*rule[:2], count)
        for rule, count in zip(RULES, (30, 20))
    }
    urls = [
        *urls_by_verdict[ALLOW],
        *urls_by_verdict[BLOCK] * 2,
        None,
        "",
        "http://ü.example/" + "中" * 50_000,
    ]

    def extract_ngrams(url):
        padded = b"\xfe" * 4 + (url or "").encode() + b"\xff"
        return [padded[n : n + 5] for n in range(len(padded) - 4)]

    transition_counts = defaultdict(Counter)
    for verdict, train_urls in urls_by_verdict.items():
        for ngram in (
            ngram for url in set(train_urls) for ngram in extract_ngrams(url)
        ):
            for start in range(5):
                transition_counts[verdict, ngram[start:-1]][ngram[-1]] += 1

    def estimate_prob(verdict, ngram):
        prob = 1 / 256
        for start in reversed(range(5)):
            if counts := transition_counts.get((verdict, ngram[start:-1])):
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return prob

    results = collect_by_key(
        classify_urls(make_pages(either_spark, urls), RULES, calibration_share=0),
        "page_id",
    )
    for page_id, url in enumerate(urls):
        log_ratios = [
            math.log(estimate_prob(BLOCK, ngram) / estimate_prob(ALLOW, ngram))
            for ngram in extract_ngrams(url)
        ]
        assert results[page_id]["url_score"] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-5
        )


def test_urls_without_matching_rule_are_classified_by_model(spark):
    expected = dict.fromkeys(make_urls(ALLOW, "good.test", 300), ALLOW)
    expected |= dict.fromkeys(make_urls(BLOCK, "bad.test", 100), BLOCK)
    expected |= dict.fromkeys(make_urls(ALLOW, "unruled.example", 50), ALLOW)
    expected |= dict.fromkeys(make_urls(BLOCK, "unruled.example", 50), BLOCK)
    expected |= {"https://casino-xxx.good.test/pills/bets": ALLOW}
    classified_df = classify_urls(
        corpora.with_clashing_columns(make_pages(spark, expected), "verdict"), RULES
    )
    results = collect_by_key(classified_df, "url")
    assert {url: row["verdict"] for url, row in results.items()} == expected
    assert all(map(corpora.keeps_clashing_columns, results.values()))
    assert corpora.has_no_python_nodes(classified_df)


def test_allows_all_urls_when_there_is_no_training_data(spark):
    classified_df = classify_urls(
        make_pages(spark, ["http://a.example/", None, None]), []
    )
    assert classified_df.select("verdict", "url_score").collect() == [(ALLOW, 0)] * 3
    assert classify_urls(make_pages(spark, []), RULES).collect() == []
