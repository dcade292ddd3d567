"""Parse uploaded files, stored as one CSV string per row, into records with named columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from shelfgate.functions.csv_text import (
    parse_header,
    null_if_token,
    split_fields,
    split_records,
)
from shelfgate.functions.values import read_id
from shelfgate.operators.acceptance import NUMBER_PARSERS
from shelfgate.operators.frames import compute_once
from shelfgate.schema import EXPORTS, UPLOAD_FILES, ColumnKind, Table
from shelfgate.sizes import is_small
from shelfgate.sources.retail import RetailData

_READERS = {ColumnKind.ID: read_id, **NUMBER_PARSERS}


def get_export_files(
    data: RetailData, tables: Iterable[Table] = EXPORTS, with_arrival: bool = False
) -> DataFrame:
    """Return uploaded files matching the tables' export file names, with a parsed `header`."""
    file_names = [table.file_name for table in tables]
    files = data.raw(UPLOAD_FILES).where(col("file_name").isin(file_names))
    files = files if with_arrival else files.drop("arrived_at")
    return compute_once(files, {"header": parse_header(col("body"))})


def map_by_export(
    get_value: Callable[[Table], Column], tables: Iterable[Table] = EXPORTS
) -> Column:
    """Return `get_value(table)` for the table that matches each row's `file_name`."""
    matches_file_name = col("file_name").eqNullSafe
    return coalesce(
        *(
            when(matches_file_name(table.file_name), get_value(table))
            for table in tables
        )
    )


def missing_columns(tables: Iterable[Table] = EXPORTS) -> Column:
    """Return the required columns missing from a file's header, sorted and comma-separated."""
    required_columns = map_by_export(lambda table: lit(sorted(table.required)), tables)
    return array_join(array_except(required_columns, col("header")), ",")


def parse_file_records(files: DataFrame, with_headers: bool = False) -> DataFrame:
    """Explode files into records, replacing body and header with record_no, fields and malformed.

    Records are numbered from 1. With `with_headers`, every file, even an empty one, also has a row 0.
    File bodies are read once and never shuffled: each is split by the task that reads it.
    """
    passthrough_columns = [
        name for name in files.columns if name not in ("body", "header")
    ]
    records = posexplode_outer(split_records(col("body"))).alias("record_no", "record")
    exploded_df = files.withColumn("header_size", size("header")).select(
        *passthrough_columns, "header_size", records
    )
    if is_small(files):
        # A small table is read by one task, which would leave the other cores idle.
        exploded_df = exploded_df.repartition("file_id", "record_no")
    if not with_headers:
        exploded_df = exploded_df.where(col("record_no") > 0)
    parsed_df = compute_once(exploded_df, {"fields": split_fields(col("record"))})
    record_no = coalesce(col("record_no").cast("bigint"), lit(0))
    has_extra_fields = (record_no > 0) & (size("fields") > col("header_size"))
    return parsed_df.select(
        *passthrough_columns,
        record_no.alias("record_no"),
        "fields",
        has_extra_fields.alias("malformed"),
    )


def parse_selected_fields(
    files: DataFrame, column_names: Column, with_headers: bool = False
) -> DataFrame:
    """Run `parse_file_records` and add a `picked` array with the values of `column_names`.

    Columns missing from the header yield null. The whole array is null for malformed records.
    """
    indices = transform(column_names, header_place)
    records = parse_file_records(files.withColumn("places", indices), with_headers)
    selected_fields = transform(
        "places", lambda index: null_if_token(get("fields", index))
    )
    is_valid_record = (col("record_no") > 0) & ~col("malformed")
    return compute_once(
        records, {"picked": when(is_valid_record, selected_fields)}
    ).drop("places")


def header_place(name: Column) -> Column:
    """Return the zero-based index of the first header field matching `name`, or -1 if absent."""
    return array_position("header", name).cast("int") - 1


def with_typed_columns(
    records: DataFrame, table: Table, column_names: Sequence[str]
) -> DataFrame:
    """Expand the `picked` array, selected using `column_names`, into the table's typed columns."""
    typed_columns = {}
    for index, name in enumerate(column_names):
        text = get("picked", index)
        parser = _READERS.get(table.columns[name])
        typed_columns[name] = parser(text) if parser else text
    return compute_once(records, typed_columns).drop("picked")
