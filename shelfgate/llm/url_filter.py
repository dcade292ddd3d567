"""URL filtering by rules, falling back to a character language model likelihood ratio.

One Markov model is trained on the URLs that the rules allow and another on those they block. Model
orders are interpolated with Witten-Bell smoothing, which gives more weight to frequent contexts
with few distinct continuations. A URL's score is its per-character log likelihood under the block
model minus that under the allow model. Both models are count tables over all URLs that are joined
rather than collected, and everything is plain Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    sha2,
    substr,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from shelfgate.functions.names import named, unused_column_name
from shelfgate.llm.calibration import calibrate
from shelfgate.llm.columns import record, sanitize_text, with_struct_fields
from shelfgate.operators.joins import join_dimension
from shelfgate.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The models operate on UTF-8 bytes, so a context has at most 256 continuations. The start and end
# sentinels are bytes that never occur in UTF-8.
_ALPHABET, _START, _END = 256, b"\xfe", b"\xff"
# Scores are summed as fixed-point integers so the result does not depend on summation order.
_UNITS_PER_NAT = 1_000_000


class Rule(NamedTuple):
    """A verdict for a lowercase host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add host, path, and the longest matching `rule` and its `verdict` (null if none matches).

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from
    there to `?` or `#`. Both are empty if the URL is null or has no `://`. Ties in rule length are
    broken by list order. Rules compile to a single expression, which scales to a few hundred rules.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule either allows or blocks, not: {sorted(invalid_verdicts)}"
        )
    host, path = (
        regexp_extract(sanitize_text(url_col), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    url_parts = record(
        host=translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path=path
    )

    def match_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        result = record(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict))
        return when(host_matches & col("path").startswith(rule.path), result)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        with_struct_fields(pages, url_parts),
        coalesce(*map(match_rule, sorted_rules), no_match),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    max_order: int = 4,
    calibration_share: float = 0.2,
    url_col: str = "url",
) -> DataFrame:
    """Add the `apply_rules` columns and `url_score`, using the model verdict if no rule matches.

    URLs are deduplicated first. Of those matching a rule, `calibration_share` are held out of
    training to choose the threshold that minimizes the combined false allow and false block rates.
    The models allow everything unless the holdout contains both verdicts. A null URL is treated as
    an empty string.
    """
    urls = pages.select(sanitize_text(url_col).alias("url")).distinct()
    is_holdout = pmod(xxhash64("url"), lit(1_000)) < 1_000 * calibration_share
    columns = (
        _key(col("url")).alias("key"),
        "url",
        "verdict",
        is_holdout.alias("calibrates"),
    )
    scores = _score_urls(
        materialize(apply_rules(urls, rules).select(*columns)), max_order
    )
    holdout = scores.where(col("calibrates") & isnotnull("verdict"))
    labelled = holdout.select("score", (col("verdict") == BLOCK).alias("label"))
    threshold = calibrate(labelled, step=0.005, balanced=True).threshold

    key_col = unused_column_name(pages, "_key")
    score_col = unused_column_name(pages, "_score")
    keyed = pages.withColumn(key_col, _key(sanitize_text(url_col)))
    scored = join_dimension(
        keyed, scores.select("key", "score").toDF(key_col, score_col), key_col
    )
    with_rules = apply_rules(
        scored.select(*map(named, pages.columns), score_col), rules, url_col
    )
    model_verdict = when(col(score_col) >= threshold, BLOCK).otherwise(ALLOW)
    output_columns = {
        "verdict": coalesce("verdict", model_verdict),
        "url_score": col(score_col),
    }
    return with_rules.withColumns(output_columns).drop(score_col)


def _key(url: Column) -> Column:
    return unhex(sha2(url, 256)).substr(1, 16)


def _score_urls(urls: DataFrame, max_order: int) -> DataFrame:
    """Compute each URL's mean log likelihood ratio, in nats per byte, as `score`."""
    padded = concat(lit(_START * max_order), col("url").cast("binary"), lit(_END))
    position = explode(sequence(lit(1), octet_length("url") + 1))
    positions = with_struct_fields(urls, record(padded=padded)).withColumn(
        "place", position
    )
    ngrams = positions.withColumn(
        "gram", substring("padded", col("place"), max_order + 1)
    )
    train_label = when(~col("calibrates"), col("verdict"))
    counts = ngrams.groupBy("gram").agg(
        *(count_if(train_label == v).alias(v) for v in (ALLOW, BLOCK))
    )
    log_ratios = materialize(_compute_log_ratios(counts, max_order))
    # Aggregate each URL's n-grams map-side before joining its other columns back.
    per_url = join_dimension(ngrams.select("key", "gram"), log_ratios, "gram").groupBy(
        "key"
    )
    scores = per_url.agg((F.sum("ratio") / count("*") / _UNITS_PER_NAT).alias("score"))
    return materialize(urls.drop("url").join(scores.hint("merge"), "key"))


def _compute_log_ratios(counts: DataFrame, max_order: int) -> DataFrame:
    """Compute the block/allow log likelihood ratio of the last byte of each highest-order n-gram.

    At every order P = (count + distinct * P_lower) / (total + distinct), where total and distinct
    are the context's total and distinct continuation counts. An unseen context backs off to
    P_lower. No window partition or join key here has more than 256 rows.
    """
    exploded = counts.withColumn("order", explode(sequence(lit(0), lit(max_order))))
    suffix = substr("gram", max_order + 1 - col("order")).alias("gram")
    suffix_counts = exploded.groupBy("order", suffix).agg(
        *(F.sum(v).alias(v) for v in (ALLOW, BLOCK))
    )
    context_window = Window.partitionBy(substring("gram", 1, col("order")))

    def compute_smoothing_terms(verdict: str) -> Column:
        num_distinct = greatest(count_if(col(verdict) > 0).over(context_window), lit(1))
        denominator = F.sum(verdict).over(context_window) + num_distinct
        return record(own=col(verdict) / denominator, passed=num_distinct / denominator)

    terms = materialize(
        suffix_counts.withColumns(
            {v: compute_smoothing_terms(v) for v in (ALLOW, BLOCK)}
        )
    )
    probs_df = None
    for order in range(max_order + 1):
        ngrams = terms.where(col("order") == order).withColumn(
            "tail", substr("gram", lit(2))
        )
        if probs_df is None:
            ngrams = ngrams.withColumn("shorter", lit([1 / _ALPHABET] * 2))
        else:
            ngrams = ngrams.join(probs_df.toDF("tail", "shorter"), "tail")
        smoothed_probs = (
            col(verdict).own + col(verdict).passed * col("shorter")[index]
            for index, verdict in enumerate((ALLOW, BLOCK))
        )
        probs_df = ngrams.select("gram", array(*smoothed_probs).alias("chances"))
    log_ratio = log(col("chances")[1] / col("chances")[0])
    return probs_df.select(
        "gram", F.round(log_ratio * _UNITS_PER_NAT).cast("bigint").alias("ratio")
    )
