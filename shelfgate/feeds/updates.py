"""Validation and version ordering for the stock and product change feeds.

Delivery is at-least-once and unordered. For each key, the latest changed_at wins, with ties broken
by highest update_id; arrival time is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when, xxhash64

from shelfgate.operators.acceptance import row_violations, with_numbers, with_stored_row
from shelfgate.operators.checks import any_null, any_of
from shelfgate.schema import PRODUCT_UPDATES, STOCK_UPDATES, Table
from shelfgate.sources.batch_tables import MergedTable

STORE_PRODUCT_KEY = ["store_id", "product_id"]
VERSION_ORDER = ["changed_at", "update_id"]


def is_valid_update(feed: Table) -> Column:
    if feed is STOCK_UPDATES:
        is_valid = ~any_null(STORE_PRODUCT_KEY) & (
            col("deleted") | (col("quantity") >= 0)
        )
    else:
        is_valid = ~any_of(row_violations(feed).values())
    return is_valid.eqNullSafe(True)


def filter_valid_stock_updates(updates: DataFrame) -> DataFrame:
    """Keep updates that have a store and product id and are deletes or have a quantity >= 0.

    Deletes get a null quantity, which the stock jobs treat as a tombstone.
    """
    valid_updates = with_numbers(updates, STOCK_UPDATES).where(
        is_valid_update(STOCK_UPDATES)
    )
    quantity = when(col("deleted"), None).otherwise(col("quantity"))
    return valid_updates.withColumn("quantity", quantity).drop("deleted")


def filter_valid_product_updates(updates: DataFrame) -> DataFrame:
    """Keep updates that have a product id, name, brand, category and positive price."""
    return with_numbers(updates, PRODUCT_UPDATES).where(
        is_valid_update(PRODUCT_UPDATES)
    )


def quarantine_unusable(
    updates: DataFrame, feed: Table, folder: str, batch: str
) -> None:
    """Merge invalid messages into the feed's quarantine table, deduplicated and in raw form."""
    parsed = with_numbers(with_stored_row(updates), feed)
    path = f"{folder}/quarantine/{feed.name}"
    quarantine = MergedTable(
        updates.sparkSession, path, feed.ddl, lambda df: df.distinct()
    )
    quarantine.merge(parsed.where(~is_valid_update(feed)).select("stored.*"), batch)


def batch_fingerprint() -> Column:
    """Build a content-based batch id that is stable on replay and changes if messages are added."""
    checksum = F.sum(xxhash64("update_id").cast("decimal(20,0)"))
    return concat_ws("-", count("*"), F.hex(xxhash64(checksum)))
