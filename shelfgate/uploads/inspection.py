"""Check uploaded files for structural problems and schema drift before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from shelfgate.functions.csv_text import null_if_token
from shelfgate.functions.values import INTEGER_PATTERN, NUMBER_PATTERN
from shelfgate.sources.retail import RetailData, Source
from shelfgate.uploads.records import (
    get_export_files,
    parse_file_records,
    header_place,
    missing_columns,
)

# Ordered from narrowest to widest; a column takes the widest type among its values.
_INFERRED_TYPES = ("empty", "integer", "float", "text")
_EMPTY, _INTEGER, _FLOAT, _TEXT = range(len(_INFERRED_TYPES))


def upload_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each uploaded export is non-empty, is well-formed and has its required columns.

    Header names must match exactly. Field values are not validated.
    """
    files = get_export_files(RetailData(spark, source)).withColumn(
        "missing", missing_columns()
    )
    file_stats = (
        parse_file_records(files, with_headers=True)
        .groupBy("file_id", "upload_id", "file_name", "missing")
        .agg(
            F.max("record_no").alias("record_count"),
            count_if("malformed").alias("malformed_count"),
        )
    )
    has_valid_structure = (col("record_count") > 0) & (col("malformed_count") == 0)
    status_columns = {
        "missing_columns": col("missing"),
        "loadable": has_valid_structure & (col("missing") == ""),
    }
    return file_stats.withColumns(status_columns).drop("missing")


def upload_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Infer column types per file, then count files by file name, column and inferred type.

    As in most CSV readers, integer columns containing nulls are `float` and dates are `text`.
    Malformed records are ignored.
    """
    columns = transform(
        array_remove(array_distinct("header"), ""),
        lambda name: struct(
            name.alias("column_name"), header_place(name).alias("place")
        ),
    )
    files = get_export_files(RetailData(spark, source)).withColumn("columns", columns)
    records = parse_file_records(files, with_headers=True).where(~col("malformed"))
    cells = records.select(
        "file_id", "file_name", "record_no", "fields", inline("columns")
    )

    is_data_row = col("record_no") > 0
    value = null_if_token(get("fields", "place"))
    type_rank = (
        when(~is_data_row | value.isNull(), _EMPTY)
        .when(value.rlike(INTEGER_PATTERN), _INTEGER)
        .when(value.rlike(NUMBER_PATTERN), _FLOAT)
        .otherwise(_TEXT)
    )
    column_stats = cells.groupBy("file_id", "file_name", "column_name").agg(
        F.max(type_rank).alias("width"),
        count_if(is_data_row & value.isNull()).alias("nulls"),
    )
    is_integer_with_nulls = (col("width") == _INTEGER) & (col("nulls") > 0)
    inferred_type = get(
        lit(list(_INFERRED_TYPES)),
        when(is_integer_with_nulls, _FLOAT).otherwise(col("width")),
    )
    return column_stats.groupBy(
        "file_name", "column_name", inferred_type.alias("inferred_type")
    ).agg(count("*").alias("file_count"), F.sum("nulls").alias("null_count"))
