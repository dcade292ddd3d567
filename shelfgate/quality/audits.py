"""Audits for issues validation misses: orphaned foreign keys, duplicate keys and price outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    stack,
    trunc,
    when,
)

from shelfgate.functions.measures import safe_divide, sales_totals, sum_columns
from shelfgate.functions.text import first_matching_name
from shelfgate.operators.acceptance import row_violations, with_numbers
from shelfgate.operators.checks import any_of
from shelfgate.operators.frames import cast_decimals_to_double, union_all
from shelfgate.operators.grouping import aggregate_by_key
from shelfgate.operators.joins import join_dimension
from shelfgate.operators.sequences import (
    partition_and_order,
    sum_over_key,
    sum_preceding,
)
from shelfgate.reports.definitions import get_category_names, get_product_names
from shelfgate.schema import (
    BRANDS,
    CATEGORIES,
    CUSTOMERS,
    EXPORTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAFFS,
    STOCKS,
    STORES,
    Table,
)
from shelfgate.session import create_small_df
from shelfgate.sizes import estimate_task_count
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize_for_size_stats

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    (PRODUCTS, "brand_id", BRANDS),
    (PRODUCTS, "category_id", CATEGORIES),
    (STOCKS, "store_id", STORES),
    (STOCKS, "product_id", PRODUCTS),
    (STAFFS, "store_id", STORES),
    (STAFFS, "manager_id", STAFFS),
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDERS, "store_id", STORES),
    (ORDERS, "staff_id", STAFFS),
    (ORDER_ITEMS, "order_id", ORDERS),
    (ORDER_ITEMS, "product_id", PRODUCTS),
)

# The expected primary key of each large table.
ROW_KEYS = {
    PRODUCTS: ("product_id",),
    CUSTOMERS: ("customer_id",),
    ORDERS: ("order_id",),
    ORDER_ITEMS: ("order_id", "item_id"),
    STOCKS: ("store_id", "product_id"),
}


def foreign_key_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows per foreign key; the reports' joins silently drop such rows.

    Parent and child keys are matched in a single aggregation, so each table is read once.
    """
    data = RetailData(spark, source, reads=EXPORTS)

    def unpivot_keys(table: Table) -> DataFrame:
        values = []
        for fk_index, (child, column, parent) in enumerate(FOREIGN_KEYS):
            if child is table:
                values += [lit(fk_index), column, lit(False)]
            if parent is table:
                values += [lit(fk_index), parent.unique_id, lit(True)]
        stacked = stack(lit(len(values) // 3), *values).alias(
            "link", "key", "is_parent"
        )
        return data.raw(table).select(stacked)

    key_counts_df = (
        union_all(map(unpivot_keys, EXPORTS))
        .groupBy("link", "key")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            bool_or("is_parent").alias("known"),
        )
    )
    is_orphan = isnotnull("key") & ~col("known")
    row_count = col("rows")
    fk_counts_df = key_counts_df.groupBy("link").agg(
        F.sum(row_count).alias("child_rows"),
        F.sum(when(isnull("key"), row_count)).alias("null_rows"),
        F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    foreign_keys_df = create_small_df(
        spark,
        (
            (fk_index, child.name, column)
            for fk_index, (child, column, _) in enumerate(FOREIGN_KEYS)
        ),
        "link int, child_table string, child_column string",
    )
    return foreign_keys_df.join(fk_counts_df, "link", "left").drop("link").fillna(0)


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys; one version means exact duplicates, more means conflicting records.

    Versions are distinct rows over all raw columns, so case, whitespace and number formatting
    matter. Rows with a null key column are excluded.
    """
    data = RetailData(spark, source)
    data.require(ROW_KEYS)
    duplicates_df = union_all(
        _count_duplicate_keys(data.raw(table, keys), keys).withColumn(
            "table_name", lit(table.name)
        )
        for table, keys in ROW_KEYS.items()
    )
    return duplicates_df.select("table_name", "id_1", "id_2", "row_count", "versions")


def _count_duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Count the rows and distinct versions of each duplicate key, using one shuffle by key."""

    def count_duplicates(subset_df: DataFrame) -> DataFrame:
        versions_df = subset_df.groupBy(*subset_df.columns).count()
        id_cols = (
            col(name).alias(f"id_{position}") for position, name in enumerate(keys, 1)
        )
        key_counts_df = versions_df.groupBy(*keys).agg(
            F.sum("count").alias("row_count"), count("*").alias("versions")
        )
        return key_counts_df.where(col("row_count") > 1).select(
            *id_cols, "row_count", "versions"
        )

    def count_hot_key_duplicates(subset_df: DataFrame) -> DataFrame:
        # Repartition first, since a hot key may have as many versions as rows.
        return count_duplicates(
            subset_df.repartition(estimate_task_count(subset_df) or 1)
        )

    return aggregate_by_key(
        df.dropna(subset=keys),
        keys,
        count_duplicates,
        fold_hot=count_hot_key_duplicates,
    )


def sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the sales reports by which order lines each drops, counts once or duplicates.

    A report's join drops lines with an unknown product or category, and fans out on duplicate ids.
    This audit counts every line once, so its rows add up to the raw totals.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, PRODUCTS, CATEGORIES])
    lines_df = with_numbers(data.raw(ORDER_ITEMS), ORDER_ITEMS)
    products_df = data.raw(PRODUCTS)
    sales_df = lines_df.groupBy("product_id").agg(
        count("*").alias("line_count"), *sales_totals()
    )
    lookups = {
        "in_product_report": get_product_names(products_df),
        "in_category_report": get_category_names(products_df, data.raw(CATEGORIES)),
    }
    for column, lookup_df in lookups.items():
        status = when(F.sum("matches") == 1, "once").otherwise("multiplied")
        sales_df = sales_df.join(
            lookup_df.groupBy("product_id").agg(status.alias(column)),
            "product_id",
            "left",
        )
    by_status = sales_df.fillna("dropped", subset=list(lookups)).groupBy(*lookups)
    return cast_decimals_to_double(
        by_status.agg(*sum_columns("line_count", "total_quantity", "total_sales"))
    )


def monthly_line_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid order lines per store and month, to help locate the root cause.

    A line is invalid if it has a null or unparseable value, an out-of-range number, or both.
    Lines without an accepted order have a null store and month.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS])
    violations = row_violations(ORDER_ITEMS)
    counts = {
        "line_count": count("*"),
        "null_lines": count_if(violations["null_value"]),
        "range_lines": count_if(violations["out_of_range"]),
        "bad_lines": count_if(any_of(violations.values())),
    }
    lines_df = with_numbers(data.raw(ORDER_ITEMS), ORDER_ITEMS)
    per_order_df = lines_df.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    month = trunc(col("order_date").cast("date"), "month").alias("order_month")
    return (
        per_order_df.join(data.accepted(ORDERS), "order_id", "left")
        .groupBy("store_id", month)
        .agg(*sum_columns(*counts))
        .withColumn("bad_share", safe_divide("bad_lines", "line_count"))
        .drop("bad_lines")
    )


def line_price_outliers(
    spark: SparkSession, source: Source, factor: int = 5
) -> DataFrame:
    """Find accepted lines priced over `factor` times above or below their product's exact median.

    Such a price passes validation but most likely has a misplaced decimal point. The median is not
    weighted by quantity.
    """
    data = RetailData(spark, source)
    lines_df = data.lines().select("order_id", "item_id", "product_id", "list_price")
    price = col("list_price")
    median = col("median_price")

    def classify_outlier(min_price: Column, max_price: Column) -> Column:
        return first_matching_name(
            {"high": max_price > median * factor, "low": min_price * factor < median}
        )

    candidates_df = _compute_price_stats(lines_df).where(
        classify_outlier(col("lowest"), col("highest")).isNotNull()
    )
    medians_df = materialize_for_size_stats(candidates_df.select("product_id", median))
    joined_df = join_dimension(
        lines_df, medians_df, "product_id", keys_like=data.unjudged(ORDER_ITEMS)
    )
    classified_df = joined_df.select(
        *lines_df.columns, median, classify_outlier(price, price).alias("direction")
    )
    return cast_decimals_to_double(classified_df.dropna(subset=["direction"]))


def _compute_price_stats(lines_df: DataFrame) -> DataFrame:
    """Compute each product's minimum, median and maximum price from its line counts per price."""
    price_count = col("count")
    cheaper_count = col("cheaper")
    total_count = col("all_lines")
    histogram_df = lines_df.groupBy("product_id", "list_price").count()
    cumulative = partition_and_order(histogram_df, ["product_id"], ["list_price"]).scan(
        cheaper=sum_preceding(price_count), all_lines=sum_over_key(price_count)
    )
    is_middle = (2 * cheaper_count <= total_count) & (
        total_count <= 2 * (cheaper_count + price_count)
    )
    middle_price = when(is_middle, col("list_price"))
    return cumulative.rows.groupBy("product_id").agg(
        F.min("list_price").alias("lowest"),
        ((F.min(middle_price) + F.max(middle_price)) / 2).alias("median_price"),
        F.max("list_price").alias("highest"),
    )
