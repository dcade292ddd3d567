"""Corpus table readers and the train/test split of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `labels` or `pages`."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents held out from all training. A null doc_id is not held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_rows(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return read_table(spark, corpus_dir, table_name).where(~held_out())
