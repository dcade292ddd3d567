"""Quarantine invalid rows with their rejection reason so that valid rows remain usable."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from shelfgate.functions.text import join_matching_names
from shelfgate.operators.acceptance import (
    ACCEPTED,
    validate_rows,
    with_numbers,
    with_stored_row,
)
from shelfgate.operators.checks import any_of, outside
from shelfgate.operators.frames import compute_once, union_all
from shelfgate.quality.cleaners import CLEANERS
from shelfgate.schema import AS_EXPORTED, EXPORTS, ORDER_ITEMS, Range, Table
from shelfgate.session import run_concurrently
from shelfgate.sources.retail import RetailData, Source
from shelfgate.storage import Location, replacing
from shelfgate.workspace import resolve_output_folder, publish_partition


def write_accepted_and_quarantined(
    data: RetailData,
    table: Table,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite a table's output in `accepted/` and `quarantine/`, and read both back.

    Each row is validated and written once, partitioned by outcome, with all of its source columns.
    If `transform` is applied first, rejected rows keep their original values in `AS_EXPORTED`.
    """
    spark = data.spark
    df = data.delivered(table, with_malformed=True)
    if transform:
        validated_df = validate_rows(
            transform(df.withColumn(AS_EXPORTED, struct(*table.columns))), table
        )
        is_rejected = col("outcome") != ACCEPTED
        validated_df = validated_df.withColumn(
            AS_EXPORTED, when(is_rejected, col(AS_EXPORTED))
        )
    else:
        validated_df = validate_rows(df, table)
    validated_df = data.as_delivered(table, validated_df)
    template_df = validated_df.drop("outcome")

    accepted_path, quarantine_path = (
        f"{folder}/{p}/{table.name}.parquet" for p in (ACCEPTED, "quarantine")
    )
    with replacing(spark, quarantine_path) as staging_path:
        validated_df.write.partitionBy("outcome").parquet(staging_path)
        publish_partition(
            f"{staging_path}/outcome={ACCEPTED}", accepted_path, like=template_df
        )
        if not Location(spark, f"{staging_path}/outcome=*").matches():
            validated_df.limit(0).write.mode("append").parquet(staging_path)
    return (
        spark.read.schema(template_df.schema).parquet(accepted_path),
        spark.read.schema(validated_df.schema).parquet(quarantine_path),
    )


def quarantine_bad_rows(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    typed: bool = False,
) -> DataFrame:
    """Split the nine exports into accepted and quarantined rows, and count them by outcome.

    A CSV record with too many fields is quarantined as `malformed`, with its raw text. Any other
    job can use the `accepted` folder as input. With `typed`, numeric order item and stock columns
    are written with numeric types, so downstream jobs do not have to parse them again.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)

    def split_table(table: Table) -> DataFrame:
        parse_numbers = (
            partial(with_numbers, table=table) if typed and table.ranges else None
        )
        accepted_df, rejected_df = write_accepted_and_quarantined(
            data, table, folder, parse_numbers
        )
        combined_df = rejected_df.select("outcome").union(
            accepted_df.select(lit(ACCEPTED))
        )
        return combined_df.withColumn("table_name", lit(table.name))

    outcomes_df = union_all(
        run_concurrently(spark, (partial(split_table, table) for table in EXPORTS))
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count")
    )


def order_item_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw order items that fail validation or cleaning, with the failing column names.

    The two rule sets differ: a zero price fails only cleaning, while a null price or a discount
    of 1.5 fails only validation.
    """
    items_df = with_numbers(
        with_stored_row(RetailData(spark, source).raw(ORDER_ITEMS)), ORDER_ITEMS
    )
    cleaner = CLEANERS[ORDER_ITEMS]
    violations = {
        "validation_faults": _list_invalid_columns(
            ORDER_ITEMS.required, ORDER_ITEMS.ranges
        ),
        "cleaning_faults": _list_invalid_columns(
            cleaner.not_null, cleaner.ranges.values()
        ),
    }
    is_rejected = any_of(col(name) != "" for name in violations)
    return (
        compute_once(items_df, violations)
        .where(is_rejected)
        .select("stored.*", *violations)
    )


def _list_invalid_columns(not_null: Iterable[str], ranges: Iterable[Range]) -> Column:
    violations = {name: [] for name in ORDER_ITEMS.columns}
    for name in not_null:
        violations[name].append(isnull(name))
    for valid_range in ranges:
        violations[valid_range.column].append(outside(valid_range))
    return join_matching_names(
        {
            name: any_of(conditions)
            for name, conditions in violations.items()
            if conditions
        }
    )
