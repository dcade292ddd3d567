"""Incrementally load uploaded files of one export type into a typed table, exactly once per file.

A load first claims the new file IDs as a batch, then reads the file bodies once and writes their
records and ledger entries under that batch name. An interrupted batch is completed by the next
load. If there are no new IDs to load, no file bodies are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit, when

from shelfgate.operators.acceptance import row_violations
from shelfgate.operators.checks import any_of
from shelfgate.operators.frames import cast_decimals_to_double, union_all
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import ORDER_ITEMS, PRODUCTS, UPLOAD_FILES, Table
from shelfgate.session import run_concurrently
from shelfgate.sources.batch_tables import BatchTable
from shelfgate.sources.retail import RetailData, Source
from shelfgate.uploads.records import (
    get_export_files,
    missing_columns,
    parse_selected_fields,
    with_typed_columns,
)
from shelfgate.workspace import (
    release_materialized,
    materialize,
    materialize_for_size_stats,
    resolve_output_folder,
)

_LINEAGE_COLUMNS = ("file_id", "upload_id", "record_no")
_LEDGER_DDL = (
    "file_id bigint, upload_id bigint, missing_columns string, skipped boolean"
)
# Caps the number of broadcast IDs. Larger sets of new files are split into multiple batches.
_FILES_PER_BATCH = 2_000_000


def ingest_files(
    data: RetailData, table: Table, folder: str, enforce_rules: bool
) -> tuple[DataFrame, DataFrame]:
    """Load a table's new files into `<table>/loaded`, `/quarantine` and the ledger `/files`.

    Malformed records are quarantined with their raw fields. With `enforce_rules`, records that
    violate the table's rules are also quarantined, and files missing a required column are skipped.
    Returns all loaded records and all quarantined records.
    """
    spark, path = data.spark, f"{folder}/{table.name}"
    files = get_export_files(data, [table])
    claims = BatchTable(spark, f"{path}/claims", "file_id bigint")
    _claim_new_files(
        data.raw(UPLOAD_FILES).where(col("file_name") == table.file_name), claims
    )

    record_ddl = ", ".join(
        [*(f"{name} bigint" for name in _LINEAGE_COLUMNS), table.typed_ddl]
    )
    ledger = BatchTable(spark, f"{path}/files", _LEDGER_DDL)
    loaded = BatchTable(spark, f"{path}/loaded", record_ddl)
    quarantine = BatchTable(
        spark,
        f"{path}/quarantine",
        f"{record_ddl}, outcome string, fields array<string>",
    )
    should_ingest = (col("record_no") > 0) & ~col("skipped")
    sink_filters = {
        ledger: col("record_no") == 0,
        loaded: should_ingest & isnull("outcome"),
        quarantine: should_ingest & isnotnull("outcome"),
    }
    for batch in claims.batches:
        if any(batch not in sink.batches for sink in sink_filters):
            claimed_files = _filter_claimed_files(files, claims.read_batches(batch))
            records = materialize(
                _parse_and_validate_records(claimed_files, table, enforce_rules)
            )
            run_concurrently(
                spark,
                (
                    partial(sink.add, records.where(sink_filters[sink]), batch)
                    for sink in sink_filters
                ),
            )
            release_materialized(records)
    return loaded.read(), quarantine.read()


def _claim_new_files(files: DataFrame, claims: BatchTable) -> None:
    """Claim new file IDs in ascending order, in batches of at most `_FILES_PER_BATCH`."""
    new_ids = files.select("file_id")
    if claims.batches:
        new_ids = materialize_for_size_stats(
            join_dimension(new_ids, claims.read(), "file_id", "left_anti")
        )
    remaining_ids = new_ids
    for _ in range(0, new_ids.count(), _FILES_PER_BATCH):
        batch = f"load-{len(claims.batches)}"
        claims.add(remaining_ids.orderBy("file_id").limit(_FILES_PER_BATCH), batch)
        max_claimed_id = claims.read_batches(batch).select(F.max("file_id"))
        remaining_ids = new_ids.where(col("file_id") > max_claimed_id.scalar())


def _filter_claimed_files(files: DataFrame, claimed_ids: DataFrame) -> DataFrame:
    """Select the claimed files without a shuffle. The ID range enables Parquet data skipping."""
    min_id, max_id = claimed_ids.agg(F.min("file_id"), F.max("file_id")).first()
    files_in_range = files.where(col("file_id").between(min_id, max_id))
    return files_in_range.join(broadcast(claimed_ids), "file_id", "left_semi")


def _parse_and_validate_records(
    files: DataFrame, table: Table, enforce_rules: bool
) -> DataFrame:
    """Return each record with its `outcome` (null if valid), plus a record 0 for each file."""
    column_names = list(table.columns)
    checked_files = files.withColumn("missing_columns", missing_columns([table]))
    records = with_typed_columns(
        parse_selected_fields(checked_files, lit(column_names), with_headers=True),
        table,
        column_names,
    )
    violates_rules = lit(enforce_rules) & any_of(row_violations(table).values())
    status_columns = {
        "skipped": lit(enforce_rules) & (col("missing_columns") != ""),
        "outcome": when(col("malformed"), "malformed").when(violates_rules, "rejected"),
    }
    raw_fields = when(isnotnull("outcome"), col("fields"))
    return records.withColumns(status_columns).withColumn("fields", raw_fields)


def ingest_order_item_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load dealers' order items and return every record marked as loaded, rejected or malformed.

    A malformed record has more fields than its header, and a rejected one violates a rule. Files
    missing a required column are recorded in the ledger and produce no records.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    loaded, quarantined = ingest_files(data, ORDER_ITEMS, folder, enforce_rules=True)
    records = union_all([loaded.withColumn("outcome", lit("loaded")), quarantined])
    return cast_decimals_to_double(records.drop("file_id", "fields"))


def ingest_product_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load dealers' product catalogues regardless of their headers, preserving names verbatim.

    Missing columns are filled with nulls. No rules are enforced; only malformed records are excluded.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    loaded, _ = ingest_files(data, PRODUCTS, folder, enforce_rules=False)
    return cast_decimals_to_double(loaded.drop("file_id"))
