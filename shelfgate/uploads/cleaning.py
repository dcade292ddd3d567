"""Clean dealer files with the cleaner for each table, preserving all source columns.

Each file has its own header, so files are exploded into one row per cell. Cleaning rules are looked
up by file name and column name. If a column name is duplicated, only its first column is cleaned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfgate.functions.csv_text import format_field, null_if_token
from shelfgate.functions.text import first_matching_name
from shelfgate.functions.values import clip, read_id
from shelfgate.operators.checks import any_of, outside
from shelfgate.operators.frames import compute_once
from shelfgate.operators.joins import join_dimension
from shelfgate.quality.cleaners import CLEANERS, Cleaner
from shelfgate.schema import CUSTOMERS, STOCKS, UPLOAD_FILES, ColumnKind, Table
from shelfgate.sources.retail import RetailData, Source
from shelfgate.storage import Location
from shelfgate.uploads.records import (
    get_export_files,
    parse_file_records,
    map_by_export,
    header_place,
)
from shelfgate.workspace import materialize, resolve_output_folder, publish_table

PASSED = "passed"
_FILE_COLUMNS = ("file_id", "upload_id", "file_name")
# These tables require only the listed columns, but every column present is checked for nulls.
_REQUIRED_COLUMN_OVERRIDES = {CUSTOMERS: CUSTOMERS.required, STOCKS: ("quantity",)}


def upload_cleaning_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each uploaded export against its cleaner's rules and return one outcome per file.

    The outcome is the first match among no_header, malformed, missing_column, null_value,
    duplicate_id, duplicate_email, out_of_range and passed. Customers and stocks must have no nulls
    in any column, including undeclared ones; null_columns lists the columns that fail.
    """
    return _validate_cells(_extract_cleaned_cells(RetailData(spark, source)))


def clean_upload_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Clean dealer files, write the valid ones with all their columns, and return their cells.

    Cleaned files are stored as CSV text in `cleaned_uploads/upload_files.parquet`. Like the input,
    it has one row per upload and file name, so other upload jobs can use the folder as a source. If
    a file fails validation, its previous copy is retained and `checks.parquet` in the same folder
    records the reason.
    """
    data = RetailData(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/cleaned_uploads"
    cells = materialize(_extract_cleaned_cells(data))
    check_results = publish_table(_validate_cells(cells), f"{folder}/checks.parquet")
    valid_file_ids = check_results.where(col("outcome") == PASSED).select("file_id")
    valid_cells = join_dimension(cells, valid_file_ids, "file_id", "left_semi")
    _overwrite_copies(
        _build_csv_bodies(valid_cells), f"{folder}/{UPLOAD_FILES.name}.parquet"
    )

    value = col("value")
    is_number = _has_column_kind(ColumnKind.NUMBER, ColumnKind.COUNT, ColumnKind.YEAR)
    is_time = _has_column_kind(ColumnKind.TIME)
    return valid_cells.where(col("record_no") > 0).select(
        *("file_id", "record_no", "column_no", "column_name"),
        when(~is_number & ~is_time, value).alias("text_value"),
        when(is_number, value).cast("double").alias("number_value"),
        when(is_time, value).cast("timestamp_ntz").alias("time_value"),
    )


def _extract_cleaned_cells(data: RetailData) -> DataFrame:
    """Return each cell's cleaned `value` as a string. Header cells (record 0) have a null value."""

    def get_required_columns(table: Table) -> Column:
        cleaner = CLEANERS[table]
        return lit(
            list(
                _REQUIRED_COLUMN_OVERRIDES.get(
                    table, (*cleaner.not_null, *cleaner.steps)
                )
            )
        )

    def build_column_metadata(name: Column, index: Column) -> Column:
        is_first = header_place(name) == index
        role = (
            when(is_first, concat_ws("/", "file_name", name))
            .otherwise("")
            .alias("role")
        )
        return struct((index + 1).alias("column_no"), name.alias("column_name"), role)

    files = get_export_files(data, with_arrival=True).withColumns(
        {
            "incomplete": size(
                array_except(map_by_export(get_required_columns), "header")
            )
            > 0,
            "columns": transform("header", build_column_metadata),
        }
    )
    cells = parse_file_records(files, with_headers=True).select("*", inline("columns"))
    text = when(
        col("record_no") > 0, null_if_token(get("fields", col("column_no") - 1))
    )
    raw_cells = compute_once(
        cells.withColumn("headless", isnull("fields")), {"value": text}
    )
    return compute_once(
        raw_cells.drop("columns", "fields"), {"value": _clean_cell(col("value"))}
    )


def _clean_cell(text: Column) -> Column:
    roles_by_rule = defaultdict(list)
    for table, cleaner in CLEANERS.items():
        for name, step in cleaner.steps.items():
            roles_by_rule[step, cleaner.clipped.get(name)].append(
                f"{table.file_name}/{name}"
            )
    cleaned = when(~_is_in_cleaner_columns(lambda cleaner: cleaner.steps), text)
    for (step, bounds), roles in roles_by_rule.items():
        value = clip(step(text), *bounds) if bounds else step(text)
        cleaned = cleaned.when(col("role").isin(roles), value.cast("string"))
    return cleaned


def _validate_cells(cells: DataFrame) -> DataFrame:
    is_id = _is_in_cleaner_columns(
        lambda cleaner: _filter_columns_by_kind(
            cleaner.table, cleaner.table.columns, ColumnKind.ID
        )
    )
    normalized_value = when(is_id, read_id(col("value")).cast("string")).otherwise(
        col("value")
    )
    non_nullable_files = [
        table.file_name for table, cleaner in CLEANERS.items() if cleaner.complete
    ]
    is_non_nullable = col("file_name").isin(
        non_nullable_files
    ) | _is_in_cleaner_columns(lambda cleaner: cleaner.not_null)
    unique_constraints = {
        "duplicate_id": _is_in_cleaner_columns(
            lambda cleaner: filter(None, [cleaner.table.unique_id])
        ),
        "duplicate_email": _is_in_cleaner_columns(
            lambda cleaner: [cleaner.table.email] * cleaner.unique_email
        ),
    }
    out_of_range = any_of(
        (col("role") == f"{table.file_name}/{valid_range.column}")
        & outside(valid_range, col("value").try_cast("double"))
        for table, cleaner in CLEANERS.items()
        for valid_range in cleaner.ranges.values()
    )
    # Only columns with a unique constraint are grouped by value; the rest aggregate to one row each.
    group_keys = (
        *_FILE_COLUMNS,
        "headless",
        "incomplete",
        "column_no",
        "column_name",
        "role",
    )
    value_stats = (
        compute_once(cells, {"value": normalized_value})
        .groupBy(*group_keys, when(any_of(unique_constraints.values()), col("value")))
        .agg(
            count("*").alias("cells"),
            F.max("record_no").alias("record_count"),
            bool_or("malformed").alias("malformed"),
            bool_or((col("record_no") > 0) & isnull("value") & is_non_nullable).alias(
                "has_null"
            ),
            bool_or(out_of_range).alias("out_of_range"),
        )
    )
    outcome_conditions = {
        "no_header": bool_or("headless"),
        "malformed": bool_or("malformed"),
        "missing_column": bool_or("incomplete"),
        "null_value": bool_or("has_null"),
        **{
            name: bool_or(applies & (col("cells") > 1))
            for name, applies in unique_constraints.items()
        },
        "out_of_range": bool_or("out_of_range"),
        PASSED: lit(True),
    }
    null_violations = collect_set(
        when(col("has_null"), struct("column_no", "column_name"))
    )
    check_results = value_stats.groupBy(*_FILE_COLUMNS).agg(
        F.max("record_count").alias("record_count"),
        first_matching_name(outcome_conditions).alias("outcome"),
        array_join(sort_array(null_violations)["column_name"], ",").alias(
            "null_columns"
        ),
    )
    null_columns = when(col("outcome") == "null_value", col("null_columns"))
    return check_results.withColumn("null_columns", null_columns)


def _build_csv_bodies(cells: DataFrame) -> DataFrame:
    """Serialize cells back to CSV. Each file arrived in a single row, so it fits in one again."""

    def concat_ordered(order_by: str, text: Column, separator: str) -> Column:
        parts = sort_array(collect_list(struct(order_by, text.alias("text"))))
        return array_join(parts["text"], separator)

    is_header = col("record_no") == 0
    field = format_field(when(is_header, col("column_name")).otherwise(col("value")))
    cells_by_record = cells.groupBy(*_FILE_COLUMNS, "arrived_at", "record_no")
    records = cells_by_record.agg(
        concat(concat_ordered("column_no", field, ","), lit("\n")).alias("record")
    )
    body = concat_ordered("record_no", col("record"), "").alias("body")
    return records.groupBy(*_FILE_COLUMNS, "arrived_at").agg(body)


def _overwrite_copies(cleaned_files: DataFrame, path: str) -> None:
    spark = cleaned_files.sparkSession
    upsert_keys = ["upload_id", "file_name"]
    if Location(spark, path).exists():
        cleaned_files = materialize(cleaned_files)
        unchanged_files = join_dimension(
            spark.read.parquet(path),
            cleaned_files.select(*upsert_keys),
            upsert_keys,
            "left_anti",
        )
        cleaned_files = cleaned_files.unionByName(unchanged_files)
    publish_table(cleaned_files, path)


def _is_in_cleaner_columns(get_columns: Callable[[Cleaner], Iterable[str]]) -> Column:
    """Check whether a cell is in a column that `get_columns` returns for its file's cleaner."""
    roles = (
        f"{table.file_name}/{name}"
        for table in CLEANERS
        for name in get_columns(CLEANERS[table])
    )
    return col("role").isin(*roles)


def _has_column_kind(*kinds: ColumnKind) -> Column:
    return _is_in_cleaner_columns(
        lambda cleaner: _filter_columns_by_kind(cleaner.table, cleaner.steps, *kinds)
    )


def _filter_columns_by_kind(
    table: Table, column_names: Iterable[str], *kinds: ColumnKind
) -> list[str]:
    return [name for name in column_names if table.columns[name] in kinds]
