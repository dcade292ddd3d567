"""Streaming jobs for the stock feed. There are no watermarks, so late updates are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, isnull, lit

from shelfgate.feeds.stock import stock_table
from shelfgate.feeds.updates import filter_valid_stock_updates
from shelfgate.functions.measures import total, sum_columns
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.reports.definitions import with_stock_per_store
from shelfgate.schema import STOCK_UPDATES
from shelfgate.sources.batch_tables import MergedTable
from shelfgate.sources.key_ranges import materialize_by_key, join_with_key_pruning
from shelfgate.sources.retail import RetailData, Source
from shelfgate.streaming.runner import (
    CATCH_UP,
    UpsertTable,
    TriggerConfig,
    get_streaming_folder,
    foreach_changed_batch,
    run_streams,
)
from shelfgate.workspace import temporary_tables

_BEFORE_FIRST_BATCH = -1
_PRODUCT_STOCKS_DDL = (
    "product_id bigint, total_quantity bigint, store_coverage bigint, "
    "avg_stock_per_store decimal(22,2)"
)
_ACTIVITY_KEYS = ["store_id", "change_day"]
_ACTIVITY_DDL = (
    "store_id bigint, change_day date, "
    "update_count bigint, deleted_count bigint, zero_count bigint, late_count bigint"
)


def stream_product_stocks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update the product stock report from the feed, starting from the stock export.

    Each micro-batch is merged into the stock table, and only the affected products are read back
    and recomputed. Products that no store carries any more are removed from the report.
    """
    data = RetailData(spark, source)
    folder = get_streaming_folder(spark, output_dir)
    stock = stock_table(data, f"{folder}/stock")
    catalogue_df = materialize_by_key(data.catalogue(), "product_id")
    report = UpsertTable(
        spark,
        f"{folder}/product_stocks",
        _PRODUCT_STOCKS_DDL,
        ["product_id"],
        "store_coverage > 0",
    )

    @temporary_tables()
    def refresh_report(stock_levels_df: DataFrame, batch_id: int) -> None:
        product_totals_df = stock_levels_df.groupBy("product_id").agg(
            total("quantity").alias("total_quantity"),
            count("quantity").alias("store_coverage"),
        )
        matched_df = join_with_key_pruning(
            product_totals_df, catalogue_df, "product_id"
        )
        report.replace(with_stock_per_store(matched_df), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stock.merge(batch_df, str(batch_id))
        refresh_report(stock.touched_by(str(batch_id)), batch_id)

    if not report.has(str(_BEFORE_FIRST_BATCH)):
        refresh_report(stock.read(), _BEFORE_FIRST_BATCH)
    updates_df = filter_valid_stock_updates(
        data.stream(STOCK_UPDATES, pace.source_options)
    )
    run_streams(
        {"product_stocks": updates_df.writeStream.foreachBatch(process_batch)},
        folder,
        pace,
    )
    return cast_decimals_to_double(report.read())


def stream_stock_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Count updates per store and day: total, deletions, zero quantities and over an hour late.

    Redelivered messages are deduplicated. Updates are counted by event date, however late they are.
    """
    data = RetailData(spark, source)
    folder = get_streaming_folder(spark, output_dir)
    metric_conditions = {
        "update_count": lit(True),
        "deleted_count": isnull("quantity"),
        "zero_count": col("quantity").eqNullSafe(0),
        "late_count": col("arrived_at") > col("changed_at") + expr("interval 1 hour"),
    }
    updates_df = filter_valid_stock_updates(
        data.stream(STOCK_UPDATES, pace.source_options)
    ).select(
        "update_id",
        "store_id",
        col("changed_at").cast("date").alias("change_day"),
        *(
            condition.cast("int").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )

    def aggregate_activity(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ACTIVITY_KEYS).agg(*sum_columns(*metric_conditions))

    activity = MergedTable(
        spark, f"{folder}/stock_activity", _ACTIVITY_DDL, aggregate_activity
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity.merge(batch_df, str(batch_id))

    writer = foreach_changed_batch(
        _deduplicate_stream(updates_df), activity.has, process_batch
    )
    run_streams({"stock_activity": writer}, folder, pace)
    return activity.read()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    `dropDuplicates` would send every copy of a message to the same task; an aggregation merges them
    before the shuffle. In a streaming query, `current_timestamp` is the micro-batch timestamp.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return grouped.agg(is_new).where("is_new").drop("is_new")
