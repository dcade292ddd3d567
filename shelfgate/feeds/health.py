"""Change feed monitoring for duplicate, invalid and late-arriving messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from shelfgate.feeds.updates import is_valid_update
from shelfgate.operators.acceptance import with_numbers
from shelfgate.operators.frames import union_all
from shelfgate.schema import PRODUCT_UPDATES, STOCK_UPDATES, Table
from shelfgate.sources.retail import RetailData, Source


def feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct, duplicate and invalid message counts and lag per feed and arrival date.

    max_days_late is the maximum lag of that day's messages, which bounds the past dates they affect.
    """
    data = RetailData(spark, source, reads=[STOCK_UPDATES, PRODUCT_UPDATES])
    arrival_day = col("arrived_at").cast("date")

    def read_messages(feed: Table) -> DataFrame:
        return with_numbers(data.raw(feed), feed, feed.required).select(
            lit(feed.name).alias("feed"),
            "update_id",
            arrival_day.alias("arrival_day"),
            datediff(arrival_day, col("changed_at").cast("date")).alias("days_late"),
            is_valid_update(feed).alias("usable"),
        )

    messages = union_all(map(read_messages, (STOCK_UPDATES, PRODUCT_UPDATES)))
    message_counts = messages.groupBy(*messages.columns).count()
    return message_counts.groupBy("feed", "arrival_day").agg(
        count("*").alias("message_count"),
        F.sum(col("count") - 1).alias("copy_count"),
        count_if(~col("usable")).alias("unusable_count"),
        F.max("days_late").alias("max_days_late"),
    )
