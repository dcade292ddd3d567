"""Track dealer file arrivals to detect when an upload folder is ready for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    size,
    when,
)

from shelfgate.schema import EXPORTS, UPLOAD_FILES
from shelfgate.sources.batch_tables import BatchTable
from shelfgate.sources.retail import RetailData, Source
from shelfgate.streaming.runner import (
    CATCH_UP,
    UpsertTable,
    TriggerConfig,
    get_streaming_folder,
    foreach_changed_batch,
    run_streams,
)
from shelfgate.workspace import resolve_output_folder

_ARRIVALS_DDL = (
    "upload_id bigint, file_count int, total_bytes bigint, "
    "first_arrived_at timestamp_ntz, completed_at timestamp_ntz, missing_files string"
)


def open_ready_uploads_log(spark: SparkSession, output_dir: str) -> BatchTable:
    """Open the log that records one row per upload once all nine exports have arrived."""
    path = f"{get_streaming_folder(spark, output_dir)}/ready_uploads"
    return BatchTable(spark, path, "upload_id bigint, completed_at timestamp_ntz")


def stream_upload_arrivals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Track which of the nine exports each upload has, and log it as ready once it is complete.

    The log can trigger validation, and missing_files shows what to request from each dealer. Files
    with unexpected names are ignored, and late files are never dropped.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    folder = get_streaming_folder(spark, output_dir)
    expected_files = sorted(table.file_name for table in EXPORTS)
    files_df = RetailData(spark, source).stream(UPLOAD_FILES, pace.source_options)
    file_sizes_df = files_df.where(col("file_name").isin(expected_files)).select(
        "upload_id", "file_name", "arrived_at", octet_length("body").alias("bytes")
    )
    missing_files = array_except(lit(expected_files), collect_set("file_name"))
    progress_df = file_sizes_df.groupBy("upload_id").agg(
        count("*").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
        F.min("arrived_at").alias("first_arrived_at"),
        when(size(missing_files) == 0, F.max("arrived_at")).alias("completed_at"),
        array_join(missing_files, ",").alias("missing_files"),
    )
    arrivals = UpsertTable(
        spark, f"{folder}/upload_arrivals", _ARRIVALS_DDL, ["upload_id"]
    )
    ready_log = open_ready_uploads_log(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A complete upload never changes again, so only one micro-batch emits it as complete.
        completed_df = arrivals.replace(batch_df, batch_id).dropna(
            subset=["completed_at"]
        )
        ready_log.add(completed_df, str(batch_id))

    run_streams(
        {
            "upload_arrivals": foreach_changed_batch(
                progress_df, arrivals.has, process_batch
            )
        },
        folder,
        pace,
    )
    return arrivals.read()
