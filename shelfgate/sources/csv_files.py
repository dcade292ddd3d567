"""CSV readers and writers that preserve whitespace, quotes, backslashes and line breaks.

Exports of any size are parsed with the record grammar defined in `functions.csv_text`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    first,
    get,
    left,
    length,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from shelfgate.functions.csv_text import ends_inside_quotes, null_if_token, split_fields
from shelfgate.functions.names import deduplicate_names
from shelfgate.operators.frames import compute_once
from shelfgate.schema import MALFORMED
from shelfgate.sources.csv_records import read_file_lines, merge_multiline_records
from shelfgate.storage import replacing

# By default, Spark escapes with backslashes and trims values on write.
_PUBLISHED_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_SNIFF_LINES = 10_000


class _CsvSummary(NamedTuple):
    """File statistics collected in a single pass, without parsing regular records into fields."""

    file_with_other_header: str | None = None
    records_like_header: int = 0
    has_malformed: bool = False
    has_open_quotes: bool = False


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as string columns.

    Records end in LF or CRLF, and empty lines are skipped. Short records are padded with nulls.
    Records with more fields than the header are ambiguous, so their values are null and their raw
    text goes in the `MALFORMED` column, which is only added when needed. Duplicate header names get
    a numeric suffix from the second occurrence, as in `note.1`, and empty names become `unnamed`.
    """
    lines_df = read_file_lines(spark, path)
    records_df = _strip_line_endings(lines_df)
    column_names, is_multiline = _sniff_csv(records_df)
    if (
        is_multiline
        or not column_names
        or (summary := _summarize_csv(records_df, column_names)).has_open_quotes
    ):
        records_df = _strip_line_endings(merge_multiline_records(lines_df))
        column_names = column_names or _get_first_record_fields(records_df)
        summary = (
            _summarize_csv(records_df, column_names) if column_names else _CsvSummary()
        )
    if mismatched_file := summary.file_with_other_header:
        raise ValueError(
            f"the header of {mismatched_file} differs from that of other files in {path}"
        )

    header = _string_array_literal(column_names)
    num_columns = len(column_names)
    df = compute_once(records_df.select("text"), {"fields": split_fields(col("text"))})
    # Headers are filtered by value, so data records identical to the header must be added back.
    df = df.where(col("fields") != header)
    if summary.records_like_header:
        df = df.union(spark.range(summary.records_like_header).select(lit(""), header))
    malformed_columns = []
    if summary.has_malformed:
        is_well_formed = size("fields") <= num_columns
        df = df.select(
            when(~is_well_formed, col("text")), when(is_well_formed, col("fields"))
        )
        df = df.toDF(MALFORMED, "fields")
        malformed_columns = [MALFORMED]
    values = (null_if_token(get("fields", index)) for index in range(num_columns))
    column_names = deduplicate_names(
        (name or "unnamed" for name in column_names), [MALFORMED], key=str
    )
    return df.select(*values, *malformed_columns).toDF(
        *column_names, *malformed_columns
    )


def _strip_line_endings(lines_df: DataFrame) -> DataFrame:
    text = col("text")
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return lines_df.where(~text.isin("", "\r")).withColumn("text", stripped)


def _sniff_csv(lines_df: DataFrame) -> tuple[list[str], bool]:
    """Return the header, if it is a single line, and whether any sampled line ends inside quotes.

    Finding an open quote in the first lines avoids a full scan to look for one.
    """
    text = col("text")
    sample_df = lines_df.where(col("block") == 0).coalesce(1).limit(_SNIFF_LINES)
    stats_df = sample_df.agg(
        first(text).alias("text"), bool_or(ends_inside_quotes(text)).alias("open")
    )
    header, has_open_quotes = stats_df.select(
        when(~ends_inside_quotes(text), split_fields(text)), "open"
    ).first()
    return header or [], bool(has_open_quotes)


def _get_first_record_fields(records_df: DataFrame) -> list[str]:
    first_row = (
        records_df.orderBy("place").limit(1).select(split_fields(col("text"))).first()
    )
    return first_row[0] if first_row else []


def _summarize_csv(records_df: DataFrame, header: list[str]) -> _CsvSummary:
    text = col("text")
    fields = split_fields(col("text"))
    matches_header = text.contains(header[0].partition('"')[0]) & (
        fields == _string_array_literal(header)
    )
    has_extra_fields = text.rlike(f"^(?:[^,]*+,){{{len(header)}}}+") & (
        size(fields) > len(header)
    )

    def starts_with_header(position: Column) -> Column:
        return F.min(position).eqNullSafe(F.min(when(col("like_header"), position)))

    block = col("block")
    has_header = starts_with_header(block) & starts_with_header(
        when(block == 0, col("place"))
    )
    records_by_file = compute_once(records_df, {"like_header": matches_header}).groupBy(
        "file"
    )
    file_stats_df = records_by_file.agg(
        when(~has_header, col("file")).alias("other"),
        (count_if("like_header") - 1).alias("copies"),
        bool_or(has_extra_fields).alias("malformed"),
        bool_or(ends_inside_quotes(text)).alias("open"),
    )
    summary_df = file_stats_df.agg(
        F.min("other"), F.sum("copies"), bool_or("malformed"), bool_or("open")
    )
    return _CsvSummary(*summary_df.first())


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")


def publish_csv(rows: DataFrame, path: str) -> None:
    """Replace the folder at `path` with UTF-8 CSV files that each have a header."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.options(**_PUBLISHED_CSV_OPTIONS).csv(staging_path)


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `publish_csv`. The empty string is the only string read back as null."""
    return spark.read.options(**_PUBLISHED_CSV_OPTIONS).schema(schema).csv(path)
