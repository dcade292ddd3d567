"""Streaming validation and aggregation of orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from shelfgate.functions.measures import (
    SALES_TOTALS_DDL,
    line_amount,
    merged_sales_totals,
    sales_measures,
    total,
    sum_columns,
)
from shelfgate.functions.text import first_matching_name
from shelfgate.functions.values import read_time
from shelfgate.operators.acceptance import (
    get_accepted_rows,
    with_numbers,
    with_stored_row,
)
from shelfgate.operators.checks import any_null, outside
from shelfgate.operators.frames import cast_decimals_to_double, union_all
from shelfgate.operators.grouping import aggregate_by_key
from shelfgate.operators.joins import join_dimension
from shelfgate.reports.definitions import CATEGORY_SALES, aggregate_product_sales
from shelfgate.reports.publishing import read_report
from shelfgate.schema import ORDER_ITEMS, ORDERS
from shelfgate.session import create_small_df
from shelfgate.sizes import estimate_task_count
from shelfgate.sources.batch_tables import MergedTable
from shelfgate.sources.csv_files import publish_csv
from shelfgate.sources.key_ranges import materialize_by_key, join_with_key_pruning
from shelfgate.sources.retail import RetailData, Source
from shelfgate.storage import Location
from shelfgate.streaming.runner import (
    CATCH_UP,
    UpsertTable,
    TriggerConfig,
    get_streaming_folder,
    run_streams,
)
from shelfgate.workspace import materialize_for_size_stats, temporary_tables

_CATEGORY_SALES_DDL = "category_name string, total_quantity bigint, total_sales double, avg_discount double"
_ORDER_KEYS = ["order_id", "customer_id", "order_day"]
_ORDER_MEASURES = ["line_count", "total_quantity", "total_sales"]
_ORDER_TOTALS_DDL = (
    "order_id bigint, customer_id bigint, order_day date, "
    "line_count bigint, total_quantity bigint, total_sales decimal(38,8)"
)


def stream_category_sales(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Republish the category sales report after each micro-batch of order lines.

    The catalogue is materialized once. Each micro-batch is pre-aggregated by product to avoid skew
    from best sellers, joined to just those products, and merged into exact totals per category.
    """
    data = RetailData(spark, source)
    folder = get_streaming_folder(spark, output_dir)
    report_path = f"{folder}/{CATEGORY_SALES.name}"
    lines_df = get_accepted_rows(
        data.stream(ORDER_ITEMS, pace.source_options), ORDER_ITEMS
    )
    catalogue_df = materialize_by_key(data.catalogue("category_name"), "product_id")

    def aggregate_by_category(sales_df: DataFrame) -> DataFrame:
        return sales_df.groupBy("category_name").agg(*merged_sales_totals())

    ddl = f"category_name string, {SALES_TOTALS_DDL}"
    category_totals = MergedTable(
        spark, f"{folder}/category_totals", ddl, aggregate_by_category
    )

    @temporary_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = join_with_key_pruning(
            aggregate_product_sales(batch_df), catalogue_df, "product_id"
        )
        category_totals.merge(sales_df, str(batch_id))
        report_df = category_totals.read().select("category_name", *sales_measures())
        publish_csv(report_df.orderBy(1), report_path)

    run_streams(
        {"category_totals": lines_df.writeStream.foreachBatch(process_batch)},
        folder,
        pace,
    )
    if not Location(spark, report_path).exists():
        return create_small_df(spark, [], _CATEGORY_SALES_DDL)
    return read_report(spark, CATEGORY_SALES, folder, _CATEGORY_SALES_DDL)


def stream_order_item_checks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append valid order lines to a typed table and quarantine invalid ones unchanged.

    Both outputs are exactly-once file sinks. Returns their line count and total quantity per
    outcome: accepted, null_id, null_number, bad_quantity, bad_price or bad_discount.
    """
    folder = get_streaming_folder(spark, output_dir)
    stream_df = RetailData(spark, source).stream(ORDER_ITEMS, pace.source_options)
    lines_df = with_numbers(with_stored_row(stream_df), ORDER_ITEMS).withColumn(
        "outcome", _line_rejection_reason()
    )
    outputs = {
        "accepted_lines": lines_df.where(isnull("outcome")).select(
            *ORDER_ITEMS.columns
        ),
        "quarantined_lines": lines_df.where(isnotnull("outcome")).select(
            "stored.*", "outcome"
        ),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{folder}/{name}")
        for name, df in outputs.items()
    }
    run_streams(writers, folder, pace)

    accepted_df, quarantined_df = (
        spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in outputs.items()
    )
    output_dfs = [
        accepted_df.withColumn("outcome", lit("accepted")),
        with_numbers(quarantined_df, ORDER_ITEMS),
    ]
    return (
        union_all(output_dfs)
        .groupBy("outcome")
        .agg(count("*").alias("line_count"), total("quantity").alias("total_quantity"))
    )


def _line_rejection_reason() -> Column:
    range_violations = {
        valid_range.column: outside(valid_range) for valid_range in ORDER_ITEMS.ranges
    }
    return first_matching_name(
        {
            "null_id": any_null(["order_id", "item_id", "product_id"]),
            "null_number": any_null(range_violations),
            "bad_quantity": range_violations["quantity"],
            "bad_price": range_violations["list_price"],
            "bad_discount": range_violations["discount"],
        }
    )


def stream_order_totals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain running totals for every order whose header and lines have both arrived.

    Either side can be arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, per-order line totals are stored in a table alongside the distinct headers, and each
    micro-batch rejoins the two for the affected orders.
    """
    data = RetailData(spark, source)
    folder = get_streaming_folder(spark, output_dir)
    order_day = read_time(col("order_date")).cast("date").alias("order_day")
    headers_df = data.stream(ORDERS, pace.source_options).select(
        "order_id", "customer_id", order_day
    )
    lines_df = get_accepted_rows(
        data.stream(ORDER_ITEMS, pace.source_options), ORDER_ITEMS
    )
    amounts_df = lines_df.select("order_id", lit(1), "quantity", line_amount())
    combined_df = union_all(
        [headers_df.dropna(), amounts_df.toDF("order_id", *_ORDER_MEASURES)]
    )

    def sum_by_order(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ORDER_KEYS).agg(*sum_columns(*_ORDER_MEASURES))

    def merge_order_parts(df: DataFrame) -> DataFrame:
        return aggregate_by_key(df, _ORDER_KEYS, sum_by_order)

    order_parts = MergedTable(
        spark,
        f"{folder}/order_parts",
        _ORDER_TOTALS_DDL,
        merge_order_parts,
        key="order_id",
    )
    order_totals = UpsertTable(
        spark, f"{folder}/order_totals", _ORDER_TOTALS_DDL, _ORDER_KEYS
    )

    @temporary_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch may hold an entire backlog. Materialize it to count it without reparsing.
        order_parts.merge(materialize_for_size_stats(batch_df), str(batch_id))
        parts_df = materialize_for_size_stats(order_parts.touched_by(str(batch_id)))
        known_headers_df = parts_df.dropna(subset=["customer_id"]).select(*_ORDER_KEYS)
        line_totals_df = parts_df.where(isnull("customer_id")).select(
            "order_id", *_ORDER_MEASURES
        )
        joined_df = join_dimension(
            known_headers_df,
            line_totals_df,
            "order_id",
            tasks=estimate_task_count(parts_df),
        )
        order_totals.replace(joined_df, batch_id)

    run_streams(
        {"order_totals": combined_df.writeStream.foreachBatch(process_batch)},
        folder,
        pace,
    )
    return cast_decimals_to_double(order_totals.read())
