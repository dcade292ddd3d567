"""Queries that run each operator with its default settings on a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    octet_length,
    sha2,
    substring_index,
    transform,
    xxhash64,
)

from shelfgate.llm import bpe
from shelfgate.llm.columns import sanitize_text
from shelfgate.llm.corpus import held_out, read_table, read_training_rows
from shelfgate.llm.language_id import fit_languages, identify_languages
from shelfgate.llm.packing import pack_documents
from shelfgate.llm.pii import PiiModel, find_pii, fit_pii
from shelfgate.llm.pii_examples import inject_synthetic_pii, generate_synthetic_examples
from shelfgate.llm.pii_spans import CERTAIN_DETECTORS
from shelfgate.llm.quality_rules import evaluate_quality
from shelfgate.llm.simhash import find_near_duplicate_groups
from shelfgate.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shelfgate.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from shelfgate.llm.warc import PAGE_HEADERS, build_page_records, read_warc, write_warc
from shelfgate.workspace import new_scratch_folder

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# DuckDB reference query for the expected output of `warc_round_trip`; it needs no archive.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id, 'revisit', 'response')
        AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""


def train_corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    return fit_toxicity(
        *(read_training_rows(spark, folder, name) for name in ("documents", "labels"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored_df = score_toxicity(
        _read_texts(spark, folder), train_corpus_toxicity_model(spark, folder)
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    token_ids = col("token_ids")
    return bpe.round_trip(_read_texts(spark, folder)).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata.

    A response's size and digest are computed from its payload. A revisit has no payload, so only its
    headers are read. Without `archive_dir`, the archives are kept until the application exits.
    """
    path = archive_dir or new_scratch_folder(spark)
    write_warc(build_page_records(read_table(spark, folder, "pages")), path)

    def read_records(record_type: str, size: Column, digest: Column) -> DataFrame:
        predicate = col("record_type") == record_type
        return read_warc(
            spark, path, predicate, PAGE_HEADERS, payloads=record_type == "response"
        ).select(
            col("page_id").cast("bigint"),
            size.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            col("refers_to_page_id").cast("bigint").alias("refers_to"),
        )

    header_digest = substring_index("payload_digest", ":", -1)
    responses = read_records("response", octet_length("payload"), sha2("payload", 256))
    return responses.union(
        read_records("revisit", col("payload_length"), header_digest)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's repetition metrics and quality filter result."""
    return evaluate_quality(_read_texts(spark, folder)).drop("text")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document and flag those held out from training."""
    model = fit_languages(read_training_rows(spark, folder, "documents"))
    return identify_languages(_read_texts(spark, folder), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the BPE token packing layout. Duplicate texts share a cluster and are packed apart."""
    encoded_df = bpe.encode(
        with_duplicate_clusters(read_table(spark, folder, "documents"))
    )
    return pack_documents(
        encoded_df.withColumn("length", F.size("token_ids")), tokens="length"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by `URL_RULES` or, if none matches, by a model learned from them."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def train_corpus_pii_model(docs: DataFrame) -> PiiModel:
    """Train the trees on synthetic examples and calibrate thresholds on PII injected into every text."""
    return fit_pii(
        generate_synthetic_examples(docs), calibration=inject_synthetic_pii(docs)
    )


def pii_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's PII spans, with counts and a digest of those flagged `certain`."""
    texts = _read_texts(spark, folder)
    certain_spans = F.filter("pii_spans", lambda span: span.certain)

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_pii(texts, train_corpus_pii_model(texts)).select(
        "doc_id",
        *(
            count_certain_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in CERTAIN_DETECTORS
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def with_duplicate_clusters(docs: DataFrame) -> DataFrame:
    """Add a `cluster` id shared by identical texts."""
    return docs.withColumn("cluster", xxhash64(sanitize_text("text")))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
