"""Detection of distribution drift in data that still passes row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from shelfgate.functions.measures import safe_divide, total, sum_columns
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.operators.sequences import (
    partition_and_order,
    sum_over_key,
    sum_preceding,
)
from shelfgate.schema import ORDER_ITEMS, ORDERS, ColumnKind
from shelfgate.sources.retail import RetailData, Source

_MONITORED_COLUMNS = ["quantity", "list_price", "discount"]
_GROUP_KEYS = ["order_month", "column_name"]
_COUNT_COLUMNS = ("line_count", "baseline_count")


def order_line_drift(
    spark: SparkSession, source: Source, baseline_months: int = 12
) -> DataFrame:
    """Measure each month's drift in quantity, price and discount against the preceding months.

    The distance is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two
    empirical CDFs, first reached at `at_value`. Lines are pre-aggregated by value before each
    month is exploded into the baselines of later months.
    """
    lines_df = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS]).dated_lines(
        "order_day"
    )
    numeric_cols = (
        col(name).cast(ColumnKind.NUMBER.read_type) for name in _MONITORED_COLUMNS
    )
    values_df = lines_df.select(
        trunc("order_day", "month").alias("month"), *numeric_cols
    )
    unpivoted_df = values_df.unpivot(
        "month", _MONITORED_COLUMNS, "column_name", "value"
    )
    month_offset = explode(sequence(lit(0), lit(baseline_months)))
    exploded_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .withColumn("later", month_offset)
    )
    histograms_df = (
        exploded_df.withColumn("order_month", add_months("month", col("later")))
        .groupBy(*_GROUP_KEYS, "value")
        .agg(
            total(when(col("later") == 0, col("count"))).alias("line_count"),
            total(when(col("later") > 0, col("count"))).alias("baseline_count"),
        )
    )
    cumulative = partition_and_order(histograms_df, _GROUP_KEYS, ["value"]).scan(
        **{f"below_{name}": sum_preceding(col(name)) for name in _COUNT_COLUMNS},
        **{f"all_{name}": sum_over_key(col(name)) for name in _COUNT_COLUMNS},
    )
    # Cross-multiply so that CDF differences are compared as exact integers.
    current_cumsum, baseline_cumsum = (
        (col(f"below_{name}") + col(name)).cast("decimal(18,0)")
        for name in _COUNT_COLUMNS
    )
    gap = F.abs(
        current_cumsum * col("all_baseline_count")
        - baseline_cumsum * col("all_line_count")
    )
    max_gap_df = cumulative.rows.groupBy(*_GROUP_KEYS).agg(
        *sum_columns(*_COUNT_COLUMNS),
        F.max(gap).alias("gap"),
        min_by("value", struct(-gap, "value")).alias("at_value"),
    )
    denominator = col("line_count").cast("double") * col("baseline_count")
    at_value = when(col("baseline_count") > 0, col("at_value")).alias("at_value")
    drift_df = max_gap_df.select(
        *_GROUP_KEYS,
        *_COUNT_COLUMNS,
        safe_divide("gap", denominator).alias("distance"),
        at_value,
    )
    return cast_decimals_to_double(drift_df.where(col("line_count") > 0))
