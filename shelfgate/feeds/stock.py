"""Apply the stock change feed to the initial snapshot and derive stock history from it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    nullifzero,
    stack,
    substring,
    when,
)

from shelfgate.feeds.updates import (
    VERSION_ORDER,
    STORE_PRODUCT_KEY,
    batch_fingerprint,
    quarantine_unusable,
    filter_valid_stock_updates,
)
from shelfgate.functions.measures import zero_if_null, sum_columns
from shelfgate.operators.frames import compute_daily_levels, latest_per_key, union_all
from shelfgate.operators.sequences import partition_and_order, sum_preceding
from shelfgate.schema import CATEGORIES, PRODUCTS, STOCK_UPDATES, STOCKS
from shelfgate.session import run_concurrently
from shelfgate.sources.batch_tables import MergedTable
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import release_materialized, materialize, resolve_output_folder

_LEVEL_COLUMNS = [*STORE_PRODUCT_KEY, "quantity", *VERSION_ORDER]
_LEVEL_DDL = (
    "store_id bigint, product_id bigint, quantity bigint, "
    "changed_at timestamp_ntz, update_id bigint"
)


def get_opening_levels(data: RetailData) -> DataFrame:
    """Return initial stock per store and product, with a null version that precedes all updates."""
    levels = (
        data.accepted(STOCKS).groupBy(*STORE_PRODUCT_KEY).agg(*sum_columns("quantity"))
    )
    return levels.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
        }
    )


def latest_levels(counts: DataFrame) -> DataFrame:
    return latest_per_key(
        counts.select(*_LEVEL_COLUMNS), STORE_PRODUCT_KEY, VERSION_ORDER
    )


def stock_table(data: RetailData, path: str) -> MergedTable:
    """Open the stock table, seeding it from the initial snapshot if it is new.

    Deleted keys remain as tombstones (null quantity) so that late, stale updates cannot restore them.
    """
    table = MergedTable(data.spark, path, _LEVEL_DDL, latest_levels, key="product_id")
    if not table.has("opening"):
        table.merge(get_opening_levels(data), "opening", folded=True)
    return table


def stock_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stock feed into the stock table, one batch per arrival month.

    The feed is read once and staged by month, so each merge reads only its own partition. Months
    unchanged since a previous run are skipped. Returns the non-deleted store-product rows.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    arrival_month = substring(col("arrived_at").cast("string"), 1, 7)
    updates = data.raw(STOCK_UPDATES).withColumn("month", arrival_month)
    setup_tasks = partial(stock_table, data, f"{folder}/stock"), partial(
        materialize, updates, ["month"]
    )
    table, staged = run_concurrently(spark, setup_tasks)
    for month, fingerprint in sorted(
        staged.groupBy("month").agg(batch_fingerprint()).collect()
    ):
        batch_updates = staged.where(col("month") == month).drop("month")
        batch_id = f"{month}-{fingerprint}"
        merge_tasks = [
            partial(table.merge, filter_valid_stock_updates(batch_updates), batch_id),
            partial(
                quarantine_unusable, batch_updates, STOCK_UPDATES, folder, batch_id
            ),
        ]
        run_concurrently(spark, merge_tasks)
    release_materialized(staged)
    active_stock = table.read().dropna(subset=["quantity"])
    return active_stock.select(
        *STORE_PRODUCT_KEY, "quantity", col("update_id").alias("last_update_id")
    )


def stock_report_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return products whose quantity or store coverage changes after applying the stock feed.

    Consumers of the product stock report can apply this diff instead of doing a full reload. Each
    product is `added`, `removed` or `changed`; old or new values are null if no store carries it.
    """
    data = RetailData(spark, source, reads=[STOCKS, STOCK_UPDATES, PRODUCTS])
    opening_levels = get_opening_levels(data).select(
        *STORE_PRODUCT_KEY, col("quantity").alias("old")
    )
    latest_updates = latest_levels(filter_valid_stock_updates(data.raw(STOCK_UPDATES)))
    new_quantity = when(isnull("update_id"), col("old")).otherwise(col("quantity"))
    comparison = (
        opening_levels.join(latest_updates, STORE_PRODUCT_KEY, "full")
        .groupBy("product_id")
        .agg(
            F.sum("old").alias("old_quantity"),
            F.sum(new_quantity).alias("new_quantity"),
            nullifzero(count("old")).alias("old_coverage"),
            nullifzero(count(new_quantity)).alias("new_coverage"),
        )
    )
    has_changed = (col("old_quantity") != col("new_quantity")) | (
        col("old_coverage") != col("new_coverage")
    )
    change_type = (
        when(isnull("old_coverage") & isnotnull("new_coverage"), "added")
        .when(isnotnull("old_coverage") & isnull("new_coverage"), "removed")
        .when(has_changed, "changed")
    )
    classified = comparison.select(
        "product_id", change_type.alias("change_type"), *comparison.columns[1:]
    )
    return classified.dropna(subset=["change_type"]).join(
        data.catalogue(), "product_id"
    )


def stockout_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return stockout periods per store and product, with the reason each one ended.

    A period runs from the first of consecutive zero counts to the next update that marks the
    product `restocked` or `dropped`. ended_at is null while the stockout is ongoing.
    """
    valid_updates = filter_valid_stock_updates(
        RetailData(spark, source).raw(STOCK_UPDATES)
    )
    stock_counts = valid_updates.groupBy(*STORE_PRODUCT_KEY, "changed_at").agg(
        max_by("quantity", "update_id").alias("quantity")
    )
    is_zero = col("quantity").eqNullSafe(0)
    # Gaps and islands: a run of zeros and the row ending it share a count of preceding non-zero rows.
    runs = partition_and_order(stock_counts, STORE_PRODUCT_KEY, ["changed_at"]).scan(
        run=sum_preceding((~is_zero).cast("int"))
    )
    is_restocked = bool_or(when(~is_zero, isnotnull("quantity")))
    periods = runs.rows.groupBy(*STORE_PRODUCT_KEY, "run").agg(
        F.min("changed_at").alias("started_at"),
        F.max(when(~is_zero, col("changed_at"))).alias("ended_at"),
        when(is_restocked, "restocked")
        .when(~is_restocked, "dropped")
        .alias("ended_by"),
        count_if(is_zero).alias("zero_counts"),
    )
    return periods.where(col("zero_counts") > 0).drop("run")


def daily_category_stocks(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 2, 28),
) -> DataFrame:
    """Rebuild end-of-day snapshots of the category stock report.

    Accumulates deltas instead of replicating every stock row for each day, so the cost is
    O(stock rows + updates) rather than O(stock rows * days).
    """
    data = RetailData(
        spark, source, reads=[STOCKS, STOCK_UPDATES, PRODUCTS, CATEGORIES]
    )
    stock_counts = union_all(
        [get_opening_levels(data), filter_valid_stock_updates(data.raw(STOCK_UPDATES))]
    )
    stock_day = greatest(col("changed_at").cast("date"), lit(first_day))
    dated_counts = stock_counts.select(
        *_LEVEL_COLUMNS, stock_day.alias("stock_day")
    ).where(stock_day <= last_day)
    deltas = data.with_product(
        _compute_store_product_deltas(dated_counts), "category_name", origin=STOCKS
    )
    levels = compute_daily_levels(
        _compute_coverage_deltas(deltas), "category_name", "stock_day", last_day
    )
    return levels.where(col("unique_products") > 0).select(
        "stock_day",
        "category_name",
        "total_quantity",
        "store_coverage",
        "unique_products",
    )


def _compute_store_product_deltas(counts: DataFrame) -> DataFrame:
    """Return daily deltas per store and product: `units`, and `pairs` (+1 added, -1 deleted)."""
    closing_levels = latest_per_key(
        counts, [*STORE_PRODUCT_KEY, "stock_day"], VERSION_ORDER
    )
    quantity = col("quantity")
    prev_quantity = lag(quantity).over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("stock_day")
    )
    return closing_levels.select(
        *STORE_PRODUCT_KEY,
        "stock_day",
        (zero_if_null(quantity) - zero_if_null(prev_quantity)).alias("units"),
        (
            quantity.isNotNull().cast("int") - prev_quantity.isNotNull().cast("int")
        ).alias("pairs"),
    )


def _compute_coverage_deltas(deltas: DataFrame) -> DataFrame:
    """Return category deltas, counting a store or product while it has any active stock row."""
    unpivoted_ids = stack(lit(2), lit(True), "store_id", lit(False), "product_id")
    member_key = ["category_name", "is_store", "member_id"]
    daily_deltas = (
        deltas.select("*", unpivoted_ids.alias("is_store", "member_id"))
        .groupBy(*member_key, "stock_day")
        .agg(*sum_columns("units", "pairs"))
    )
    active_pairs = F.sum("pairs").over(
        Window.partitionBy(*member_key).orderBy("stock_day")
    )
    membership_delta = (active_pairs > 0).cast("int") - (
        active_pairs > col("pairs")
    ).cast("int")
    is_store = col("is_store").cast("int")
    return daily_deltas.withColumn("entered", membership_delta).select(
        "category_name",
        "stock_day",
        (col("units") * is_store).alias("total_quantity"),
        (col("entered") * is_store).alias("store_coverage"),
        (col("entered") * (1 - is_store)).alias("unique_products"),
    )
