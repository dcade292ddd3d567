"""Run the quality-gated pipeline for all dealers at once.

Each upload is a folder of nine exports whose IDs are scoped to that upload. Instead of running once
per folder, upload_id is added to every key. A few Spark jobs can then validate and report on any
number of uploads, and an invalid upload cannot block the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from shelfgate.functions.text import first_matching_name
from shelfgate.operators.acceptance import row_violations
from shelfgate.operators.frames import union_all
from shelfgate.operators.joins import join_dimension
from shelfgate.plans.run_log import FAILED, SUCCESS, UPSTREAM_FAILED
from shelfgate.reports.definitions import (
    CATEGORY_SALES,
    REPORTS,
    Report,
    aggregate_product_sales,
)
from shelfgate.reports.publishing import write_report
from shelfgate.schema import EXPORTS, ORDER_ITEMS, PRODUCTS, UPLOAD_FILES, Table
from shelfgate.session import run_concurrently
from shelfgate.sources.retail import RetailData, Source
from shelfgate.uploads.records import (
    get_export_files,
    map_by_export,
    missing_columns,
    parse_selected_fields,
    with_typed_columns,
)
from shelfgate.workspace import materialize, resolve_output_folder, publish_table

_ROW_FAILURE_REASONS = ("null_value", "bad_email", "out_of_range")


def upload_gate_status(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate each upload, publish the reports whose inputs pass, and return each task's status.

    A failed task reports the first matching reason among no_file, malformed, empty, missing_column,
    null_value, duplicate_id, bad_email and out_of_range.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    statuses, _ = gate_uploads(data, EXPORTS, REPORTS, f"{folder}/upload_reports")
    return statuses


def upload_category_sales(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish sales by category for dealers with valid files, and record which dealers are blocked.

    The brands, categories, products, customers, orders and order_items files must all pass
    validation, and the products file must have a list_price column.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    tables = _get_upstream_tables(CATEGORY_SALES)
    _, (report,) = gate_uploads(
        data, tables, [CATEGORY_SALES], f"{folder}/upload_category_sales"
    )
    return report


def gate_uploads(
    data: RetailData, tables: Sequence[Table], reports: Sequence[Report], folder: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Write task statuses (`status.parquet`) and the reports for valid uploads to `folder`."""
    records_by_table = _parse_records_by_table(data, tables)
    uploads = data.raw(UPLOAD_FILES).select("upload_id").distinct()
    validated_records = union_all(
        _validate_records(df, table) for table, df in records_by_table.items()
    )
    check_results = uploads.join(
        _get_file_failure_reasons(validated_records), "upload_id", "left"
    )
    statuses = _compute_task_statuses(check_results, tables, reports)
    statuses = publish_table(statuses, f"{folder}/status.parquet")

    def publish_report(report: Report) -> DataFrame:
        succeeded = (col("task") == report.name) & (col("status") == SUCCESS)
        valid_upload_ids = statuses.where(succeeded).select("upload_id")
        facts, *dimensions = (
            records_by_table[table]
            .where(col("record_no") > 0)
            .select("upload_id", *table.required)
            for table in report.inputs
        )
        if ORDER_ITEMS in report.inputs:
            facts = aggregate_product_sales(facts, scope=["upload_id"])
        inputs = [
            join_dimension(facts, valid_upload_ids, "upload_id", "left_semi"),
            *dimensions,
        ]
        return write_report(report, inputs, folder, scope=["upload_id"])

    return statuses, run_concurrently(
        data.spark, (partial(publish_report, report) for report in reports)
    )


def _parse_records_by_table(
    data: RetailData, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Parse all files in one pass, then convert each table's required columns using its schema."""
    files = get_export_files(data, tables).withColumns(
        {
            "incomplete": missing_columns(tables) != "",
            "unpriced": ~array_contains("header", "list_price"),
        }
    )
    required_columns = map_by_export(lambda table: lit(list(table.required)), tables)
    records = parse_selected_fields(files, required_columns, with_headers=True).drop(
        "fields"
    )
    # Sort by file name so that reading one table can skip the other tables' Parquet pages.
    materialized_df = materialize(records.sortWithinPartitions("file_name"))
    records_by_table = {
        table: materialized_df.where(col("file_name") == table.file_name)
        for table in tables
    }
    return {
        table: with_typed_columns(df, table, table.required)
        for table, df in records_by_table.items()
    }


def _validate_records(records: DataFrame, table: Table) -> DataFrame:
    violation = when(col("record_no") > 0, first_matching_name(row_violations(table)))
    unique_id = col(table.unique_id) if table.unique_id else lit(None)
    return records.select(
        *("upload_id", "file_name", "incomplete", "unpriced", "record_no", "malformed"),
        violation.alias("fault"),
        unique_id.alias("unique_id"),
    )


def _get_file_failure_reasons(records: DataFrame) -> DataFrame:
    """Return a map of file name to failure reason for each upload. Valid files map to null."""
    has_violation = {
        name: bool_or(col("fault") == name) for name in _ROW_FAILURE_REASONS
    }
    failure_conditions = {
        "malformed": bool_or("malformed"),
        "empty": F.max("record_no") == 0,
        "missing_column": bool_or("incomplete"),
        "null_value": has_violation["null_value"],
        "duplicate_id": count("unique_id") > count_distinct("unique_id"),
        "bad_email": has_violation["bad_email"],
        "out_of_range": has_violation["out_of_range"],
    }
    file_results = records.groupBy("upload_id", "file_name", "unpriced").agg(
        first_matching_name(failure_conditions).alias("reason")
    )
    # Map keys are unique: each of the nine file names appears at most once per upload.
    return file_results.groupBy("upload_id").agg(
        map_from_entries(collect_list(struct("file_name", "reason"))).alias("reasons"),
        bool_or((col("file_name") == PRODUCTS.file_name) & col("unpriced")).alias(
            "unpriced"
        ),
    )


def _compute_task_statuses(
    check_results: DataFrame, tables: Sequence[Table], reports: Sequence[Report]
) -> DataFrame:
    """Propagate failures to downstream tasks and return one row per upload and task."""

    def build_task_metadata(task: Table | Report) -> Column:
        is_table = isinstance(task, Table)
        return struct(
            lit(task.name),
            lit(task.file_name if is_table else None),
            lit(not is_table and "list_price" in task.inputs[PRODUCTS]),
            lit([table.file_name for table in _get_upstream_tables(task)]),
        )

    tasks = inline(array(*map(build_task_metadata, [*tables, *reports])))
    upload_tasks = check_results.select(
        "*", tasks.alias("task", "own_file", "needs_price", "needed_files")
    )

    def get_failure_reason(file_name: Column) -> Column:
        is_uploaded = array_contains(map_keys("reasons"), file_name)
        return when(is_uploaded, col("reasons")[file_name]).otherwise("no_file")

    upstream_failed = exists(
        "needed_files", lambda file_name: get_failure_reason(file_name).isNotNull()
    )
    reason = when(isnotnull("own_file"), get_failure_reason(col("own_file")))
    reason = reason.when(col("needs_price") & col("unpriced"), "missing_column")
    status = (
        when(upstream_failed, UPSTREAM_FAILED)
        .when(reason.isNotNull(), FAILED)
        .otherwise(SUCCESS)
    )
    return upload_tasks.select(
        "upload_id",
        "task",
        status.alias("status"),
        when(~upstream_failed, reason).alias("reason"),
    )


def _get_upstream_tables(task: Table | Report) -> list[Table]:
    """List the tables that a task depends on, directly or transitively."""
    dependencies = set(task.needs)
    for table in reversed(EXPORTS):
        if table.name in dependencies:
            dependencies.update(table.needs)
    return [table for table in EXPORTS if table.name in dependencies]
