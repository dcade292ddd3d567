"""PII detection and redaction using regexes, with gradient-boosted trees for ambiguous matches.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always flagged.
High-recall patterns generate additional, overlapping candidates. Gradient-boosted trees score each
candidate on its format and context, and the score is compared with a threshold calibrated per kind.
The trees are trained with MLlib and compiled to a SQL expression, so detection runs in a single
pass with no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from shelfgate.functions.names import named, unused_column_name
from shelfgate.llm.calibration import calibrate_groups
from shelfgate.llm.columns import (
    let,
    record,
    prefix_scan,
    sanitize_text,
    with_struct_fields,
)
from shelfgate.llm.pii_spans import (
    CANDIDATE_DETECTORS,
    CERTAIN_DETECTORS,
    PII_KINDS,
    extract_features,
    find_spans,
)
from shelfgate.workspace import materialize

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """A SQL expression for the log odds of a feature array `f`, with a threshold per PII kind."""

    log_odds_sql: str
    thresholds: Mapping[str, float]


def fit_pii(
    annotated: DataFrame,
    sample_candidates: int = 50_000,
    trees: int = 12,
    depth: int = 6,
    calibration: DataFrame | None = None,
) -> PiiModel:
    """Train on texts with labeled `spans` (kind, start, end), e.g. `generate_synthetic_examples`.

    A candidate is positive only if it exactly matches a labeled span. The trees are trained on at
    most `sample_candidates` candidates from 75% of the texts, and the thresholds are calibrated on
    all candidates in the 25% holdout. A kind with no positives in the holdout is never selected,
    and a kind with no negatives gets a log-odds threshold of 0.

    All distinct texts in `calibration`, e.g. from `inject_synthetic_pii`, are added to the holdout.
    Their `spans` are complete only within the `known` range (start, end). Candidates outside that
    range may be real PII, so they are ignored.
    """
    examples = materialize(_label_candidates(annotated).drop("start"))
    is_holdout = pmod("draw", lit(4)) == 0
    sample = examples.where(~is_holdout).orderBy("draw", "f").limit(sample_candidates)
    weighted = materialize(
        sample.groupBy("f", "label").count().sortWithinPartitions("f", "label")
    )
    if weighted.isEmpty():
        return PiiModel("0D", {})
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.5, weightCol="count", seed=0
    )
    train_columns = {
        "features": array_to_vector("f"),
        "label": col("label").cast("double"),
    }
    log_odds_sql = _trees_to_sql(gbt.fit(weighted.withColumns(train_columns)))

    score_columns = "kind", "label", expr(log_odds_sql).alias("score")
    holdout = examples.where(is_holdout).select(*score_columns)
    if calibration is not None:
        labeled = _label_candidates(calibration, col("known"))
        deduped = (
            labeled.select("draw", "start", *score_columns)
            .distinct()
            .select(holdout.columns)
        )
        holdout = holdout.union(materialize(deduped))
    calibrations = calibrate_groups(holdout.withColumn("group", col("kind")), step=0.05)
    all_positive = (
        holdout.groupBy("kind")
        .agg(F.min("label").alias("right"))
        .where("right")
        .collect()
    )
    thresholds = {kind: fitted.threshold for kind, fitted in calibrations.items()}
    return PiiModel(log_odds_sql, thresholds | {row.kind: 0.0 for row in all_positive})


def find_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add `pii_spans`: (kind, start, end, certain) structs sorted by start, then `PII_KINDS` order.

    Offsets are in code points and end-exclusive. Certain spans are always kept, even if different
    kinds overlap. A selected candidate is dropped if it is contained in a certain span or in a
    longer or higher-scoring selected candidate. Null and empty texts have no spans.
    """
    sanitized = sanitize_text(text)
    temp_col = unused_column_name(docs, "_found")

    def detect_spans(has_digit: Column) -> Column:
        candidates = find_spans(sanitized, has_digit, CANDIDATE_DETECTORS)
        featurized = transform(
            candidates, lambda span: span.withField("f", extract_features(span))
        )
        return record(
            certain=find_spans(sanitized, has_digit, CERTAIN_DETECTORS),
            candidates=featurized,
        )

    detected = with_struct_fields(
        docs, record(**{temp_col: let(sanitized.rlike("[0-9]"), detect_spans)})
    )
    log_odds = expr(f"transform({temp_col}.candidates.f, f -> {model.log_odds_sql})")
    thresholds = lit([float(model.thresholds.get(kind, "inf")) for kind in PII_KINDS])
    scored = zip_with(col(temp_col).candidates, log_odds, _to_sortable_span)
    selected = F.filter(scored, lambda span: -span.doubt >= thresholds[span["rank"]])
    certain = transform(
        col(temp_col).certain, lambda span: _to_sortable_span(span, lit(float("inf")))
    )
    spans = let(sort_array(concat(certain, selected)), _resolve_overlaps)
    return with_struct_fields(detected, record(pii_spans=spans)).drop(temp_col)


def redact_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Run `find_pii` and replace each span in the text with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged under the first span's placeholder. Texts without spans, including
    nulls, are unchanged. Span offsets refer to the original text.
    """
    spans = col("pii_spans")

    def redact_text(code_points: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            segment = substring(code_points, 4 * start + 1, 4 * (stop - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                slice_text(prev_end, span.start), lit("["), upper(span.kind), lit("]")
            )
            return when(span.start >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), length(named(text)))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
    code_points = encode(sanitize_text(text), "UTF-32")
    max_ends = prefix_scan(spans["end"], greatest)
    redacted = let(
        record(points=code_points, reached=max_ends),
        lambda x: redact_text(x.points, x.reached),
    )
    output_text = when(size(spans) > 0, redacted).otherwise(named(text))
    return with_struct_fields(
        find_pii(docs, model, text), record(**{text: output_text})
    )


def _label_candidates(annotated: DataFrame, known: Column | None = None) -> DataFrame:
    """Return (draw, start, kind, label, f) for each candidate, or only those overlapping `known`."""
    text = sanitize_text("text")
    candidates = let(
        text.rlike("[0-9]"),
        lambda has_digit: find_spans(text, has_digit, CANDIDATE_DETECTORS),
    )
    if known is not None:
        candidates = F.filter(
            candidates, lambda span: (span.start < known.end) & (span.end > known.start)
        )
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span.start == candidate.start) & (span.end == candidate.end)
        return same_offsets & (span.kind == candidate.kind)

    df = annotated.select("spans", xxhash64(text), explode(candidates))
    label = coalesce(exists("spans", matches_candidate), lit(False))
    labeled_features = record(label=label, f=extract_features(candidate))
    df = with_struct_fields(df.toDF("spans", "draw", "candidate"), labeled_features)
    return df.select("draw", "candidate.start", "candidate.kind", "label", "f")


def _to_sortable_span(span: Column, log_odds: Column) -> Column:
    """Build a span struct that sorts by start, then longest first, then highest score first."""
    sort_keys = {"start": span.start, "shortness": -span.end, "doubt": -log_odds}
    return record(**sort_keys, rank=span["rank"], end=span.end, kind=span.kind)


def _resolve_overlaps(contenders: Column) -> Column:
    def is_certain(span: Column) -> Column:
        return span.doubt == float("-inf")

    def drop_contained_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return is_certain(span) | (
                span.end > coalesce(get(max_ends, i - 1), lit(0))
            )

        return F.filter(contenders, should_keep)

    def to_sortable_output(span: Column) -> Column:
        result = record(
            kind=span.kind, start=span.start, end=span.end, certain=is_certain(span)
        )
        return record(start=span.start, rank=span["rank"], span=result)

    resolved_spans = let(prefix_scan(contenders["end"], greatest), drop_contained_spans)
    return sort_array(transform(resolved_spans, to_sortable_output))["span"]


def _trees_to_sql(model: GBTClassificationModel) -> str:
    def node_to_sql(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
            return f"{float(line.removeprefix('Predict:'))!r}D"
        left = node_to_sql(lines)
        _ = next(lines)
        right = node_to_sql(lines)
        return f"if(f[{split[1]}] <= {split[2]}D, {left}, {right})"

    trees = (
        node_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{2 * weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
