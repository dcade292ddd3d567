"""Catalogue upserts and price history from the product change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, max_by, struct, when

from shelfgate.feeds.updates import (
    VERSION_ORDER,
    batch_fingerprint,
    quarantine_unusable,
    filter_valid_product_updates,
)
from shelfgate.functions.measures import total, sum_columns
from shelfgate.functions.text import clean_name
from shelfgate.operators.frames import cast_decimals_to_double, union_all
from shelfgate.operators.sequences import (
    partition_and_order,
    next_value,
    previous_value,
    sum_preceding,
)
from shelfgate.schema import ORDER_ITEMS, ORDERS, PRODUCT_UPDATES, PRODUCTS
from shelfgate.session import run_concurrently
from shelfgate.sources.batch_tables import MergedTable
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import resolve_output_folder, publish_table

_CATALOGUE_DDL = f"{PRODUCTS.typed_ddl}, changed_at timestamp_ntz, update_id bigint, exported boolean"


def product_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert product updates into the cleaned catalogue table and quarantine invalid updates.

    Each update replaces the whole row. Returns every product, labelled inserted, updated or
    untouched relative to the initial snapshot.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    table = MergedTable(
        spark, f"{folder}/catalogue", _CATALOGUE_DDL, _get_latest_products
    )
    cleaned_name = clean_name(col("product_name"))
    if not table.has("opening"):
        null_version = dict.fromkeys(VERSION_ORDER, lit(None))
        snapshot_columns = {
            "product_name": cleaned_name,
            "exported": lit(True),
            **null_version,
        }
        table.merge(
            data.accepted(PRODUCTS).withColumns(snapshot_columns),
            "opening",
            folded=True,
        )

    updates = data.raw(PRODUCT_UPDATES)
    (batch_id,) = updates.agg(batch_fingerprint()).first()
    valid_updates = filter_valid_product_updates(updates).withColumns(
        {"product_name": cleaned_name, "exported": lit(False)}
    )
    merge_tasks = [
        partial(table.merge, valid_updates, batch_id),
        partial(quarantine_unusable, updates, PRODUCT_UPDATES, folder, batch_id),
    ]
    run_concurrently(spark, merge_tasks)

    change_type = when(col("exported"), "updated").otherwise("inserted")
    outcome = when(isnull("update_id"), "untouched").otherwise(change_type)
    columns = outcome.alias("outcome"), col("update_id").alias("last_update_id")
    return cast_decimals_to_double(table.read().select(*PRODUCTS.columns, *columns))


def _get_latest_products(versions: DataFrame) -> DataFrame:
    value_columns = [name for name in PRODUCTS.columns if name != "product_id"]
    latest = versions.groupBy("product_id").agg(
        F.max(struct(*VERSION_ORDER, *value_columns)).alias("latest"),
        bool_or("exported").alias("exported"),
    )
    return latest.select("product_id", "latest.*", "exported")


def _get_price_history(data: RetailData) -> DataFrame:
    """Return each product's effective price at each of its update timestamps."""
    valid_updates = filter_valid_product_updates(data.raw(PRODUCT_UPDATES))
    latest_price = max_by("list_price", "update_id").alias("price")
    return valid_updates.groupBy("product_id", col("changed_at").alias("moment")).agg(
        latest_price
    )


def product_price_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write product prices as an SCD Type 2 table; valid_to is exclusive, or null if current.

    Only a price change creates a new version; updates to other columns do not. The catalogue holds
    only the latest price, so past sales are compared against this history.
    """
    prices = partition_and_order(
        _get_price_history(RetailData(spark, source)), ["product_id"], ["moment"]
    )
    price = col("price")
    changed_at = col("moment")
    periods = (
        prices.scan(old_price=previous_value(price))
        .where(~price.eqNullSafe(col("old_price")))
        .scan(earlier=sum_preceding(lit(1)), valid_to=next_value(changed_at))
    )
    history = periods.rows.select(
        "product_id",
        (col("earlier") + 1).cast("int").alias("version"),
        price.alias("list_price"),
        changed_at.alias("valid_from"),
        "valid_to",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/product_price_history.parquet"
    return cast_decimals_to_double(publish_table(history, path))


def line_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each product's order lines sold at, below and above the catalogue price at order time.

    Performs an as-of join by unioning prices and sales into one timeline and forward-filling the
    price. This avoids joining every order line to every historical price of its product.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS, PRODUCT_UPDATES])
    sales = (
        data.dated_lines("order_date")
        .groupBy("product_id", col("order_date").alias("moment"), "list_price")
        .agg(count("*").alias("lines"), *sum_columns("quantity"))
    )
    # Price changes have a null list_price, so they sort before sales with the same timestamp.
    timeline = partition_and_order(
        union_all([sales, _get_price_history(data)]),
        ["product_id"],
        ["moment", "list_price"],
    )
    priced_sales = timeline.scan(in_force=previous_value(col("price"))).rows.dropna(
        subset=["lines"]
    )
    price_diff = col("list_price") - col("in_force")
    line_count = col("lines")
    audit = priced_sales.groupBy("product_id").agg(
        total(when(price_diff.isNull(), line_count)).alias("unpriced_lines"),
        total(when(price_diff == 0, line_count)).alias("equal_lines"),
        total(when(price_diff < 0, line_count)).alias("below_lines"),
        total(when(price_diff > 0, line_count)).alias("above_lines"),
        total(col("quantity") * price_diff).alias("price_gap"),
    )
    return cast_decimals_to_double(audit)
