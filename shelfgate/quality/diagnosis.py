"""Root-cause audits that help fix data quality issues in the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    when,
)

from shelfgate.functions.text import clean_code, clean_name
from shelfgate.functions.values import read_time
from shelfgate.operators.frames import compute_once, union_all
from shelfgate.quality.cleaners import CLEANERS
from shelfgate.schema import (
    BRANDS,
    CATEGORIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STOCKS,
    STORES,
    Table,
)
from shelfgate.sources.retail import RetailData, Source

_NAME_COLUMNS = {
    BRANDS: "brand_name",
    CATEGORIES: "category_name",
    PRODUCTS: "product_name",
    STORES: "store_name",
}


def unreadable_value_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Group unparseable numbers and dates by format pattern (`shape`), such as `$9.9` or `9,9`.

    A pattern replaces each run of digits with `9` and each run of letters with `a`. A frequent
    pattern points to one source system's format; `example` is the pattern's minimum value.
    """
    tables = (PRODUCTS, STOCKS, ORDERS, ORDER_ITEMS)
    data = RetailData(spark, source, reads=tables)

    def find_unparseable_values(table: Table) -> DataFrame:
        cleaner = CLEANERS[table]
        unparseable = {
            name: when(step(col(name)).isNull(), col(name))
            for name, step in cleaner.steps.items()
            if not cleaner.stays_text(name)
        }
        unpivoted_df = compute_once(data.raw(table), unparseable).unpivot(
            [], list(unparseable), "column_name", "value"
        )
        return unpivoted_df.dropna().withColumn("table_name", lit(table.name))

    pattern = regexp_replace(regexp_replace("value", "[0-9]+", "9"), r"\p{L}+", "a")
    return (
        union_all(map(find_unparseable_values, tables))
        .groupBy("table_name", "column_name", pattern.alias("shape"))
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
    )


def name_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """List the names shared by multiple brands, categories, products or stores after cleaning.

    Reports grouped by name already merge ids with identical raw names. Spelling variants currently
    appear as separate rows, and would be merged after cleaning.
    """
    data = RetailData(spark, source, reads=_NAME_COLUMNS)
    names_df = union_all(
        data.raw(table)
        .dropna(subset=[table.unique_id, column])
        .select(lit(table.name), table.unique_id, column)
        .toDF("table_name", "id", "spelling")
        for table, column in _NAME_COLUMNS.items()
    )
    name_counts_df = names_df.groupBy(
        "table_name", clean_name(col("spelling")).alias("name")
    ).agg(
        count_distinct("id").alias("id_count"),
        count_distinct("spelling").alias("spelling_count"),
        F.min("id").alias("first_id"),
    )
    return name_counts_df.where(col("id_count") > 1)


def order_date_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each store's order rows whose dates are inconsistent with each other or the status.

    These rows pass validation, but the shipping metrics exclude or misinterpret them.
    """
    stages = ("order", "required", "shipped")
    date_cols = {
        f"{stage}_day": read_time(col(f"{stage}_date")).cast("date") for stage in stages
    }
    orders_df = RetailData(spark, source).raw(ORDERS)
    parsed_df = compute_once(
        orders_df, date_cols | {"status": clean_code(col("order_status"))}
    )
    order_day, required_day, shipped_day = map(col, date_cols)
    has_shipped_status = col("status").eqNullSafe("SHIPPED")
    violations = {
        "undated": order_day.isNull(),
        "required_before_ordered": required_day < order_day,
        "shipped_before_ordered": shipped_day < order_day,
        "shipped_without_date": has_shipped_status & shipped_day.isNull(),
        "dated_but_not_shipped": ~has_shipped_status & shipped_day.isNotNull(),
    }
    counts = (count_if(condition).alias(name) for name, condition in violations.items())
    return parsed_df.groupBy("store_id").agg(count("*").alias("order_rows"), *counts)
