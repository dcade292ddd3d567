"""Build packed training sequences from raw documents using the `shelfgate.llm` operators.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

CORPUS contains `documents.parquet` and `labels.parquet`. Each stage takes the Spark session, the
previous stage's output and the corpus directory. All stages except the last preserve their input
columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from shelfgate.llm import bpe
from shelfgate.llm.corpus import read_table
from shelfgate.llm.packing import pack_documents
from shelfgate.llm.pii import redact_pii
from shelfgate.llm.quality_rules import evaluate_quality
from shelfgate.llm.queries import (
    train_corpus_pii_model,
    train_corpus_toxicity_model,
    with_duplicate_clusters,
)
from shelfgate.llm.simhash import drop_near_duplicates
from shelfgate.llm.toxicity import score_toxicity
from shelfgate.session import build_session
from shelfgate.workspace import resolve_output_folder, publish_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped as too short."""
    return evaluate_quality(_wrap_rows(docs)).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus. Null texts are kept."""
    scored_df = score_toxicity(
        _wrap_rows(docs), train_corpus_toxicity_model(spark, sf_dir)
    )
    return scored_df.where(~col("is_toxic")).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id per near-duplicate cluster.

    Identical rows share a cluster, and all null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update n_chars if present. Rows without PII are unchanged."""
    redacted_df = redact_pii(_wrap_rows(docs), train_corpus_pii_model(docs))
    redacted_row = col("row").withField("text", col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        redacted_row = redacted_row.withField(
            "n_chars", length("text").cast(n_chars_type)
        )
    output_row = when(size("pii_spans") > 0, redacted_row).otherwise(col("row"))
    return redacted_df.select(inline(array(output_row)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their token IDs and sequence positions.

    A null or empty text produces one row with no assigned sequence.
    """
    clustered_df = with_duplicate_clusters(docs.select("doc_id", "source", "text"))
    return pack_documents(bpe.encode(clustered_df))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, write each output to `<stage>.parquet` and return the final one."""
    resolved_output_dir = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = publish_table(
            stage_fn(spark, docs, sf_dir), f"{resolved_output_dir}/{stage_name}.parquet"
        )
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all input columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of the documents and labels")
    parser.add_argument("output", help="folder to write each stage's result into")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.output)
