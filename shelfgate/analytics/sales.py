"""Sales trends, product rankings and discount analysis over accepted order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    trunc,
    try_multiply,
    try_subtract,
    unix_date,
    when,
    year,
)

from shelfgate.functions.measures import (
    MONEY,
    line_amount,
    zero_if_null,
    safe_divide,
    sales_totals,
    sum_columns,
)
from shelfgate.operators.frames import cast_decimals_to_double, top_per_key
from shelfgate.operators.sequences import (
    partition_and_order,
    sum_over_key,
    sum_preceding,
)
from shelfgate.reports.definitions import aggregate_product_sales
from shelfgate.schema import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize

_SALES_COLUMNS = ("total_quantity", "total_sales")
# A product gets the first class whose threshold exceeds the sales share (%) of higher-ranked products.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def monthly_category_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales per category, with year-to-date totals and year-over-year ratios.

    Months without sales are zero-filled so that charts show the gap. year_ratio is null if the same
    month of the previous year had no sales or precedes the first month of data.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS, PRODUCTS, CATEGORIES])
    dated_lines = data.dated_lines("order_day").withColumn(
        "order_month", trunc("order_day", "month")
    )
    # Prune columns explicitly: a salted join hashes every input column, so Spark cannot prune them.
    lines = dated_lines.select(
        "product_id", "list_price", "discount", "quantity", "order_month"
    )
    keys = ["category_name", "order_month"]
    grouped = data.with_product(lines, "category_name").groupBy(*keys)
    monthly = materialize(grouped.agg(*sales_totals()).select(*keys, *_SALES_COLUMNS))

    month_range = sequence(
        F.min("order_month"), F.max("order_month"), expr("interval 1 month")
    )
    all_months = explode(monthly.select(month_range).scalar()).alias("order_month")
    date_spine = (
        monthly.select("category_name").distinct().select("category_name", all_months)
    )
    filled = date_spine.join(monthly, keys, "left").withColumns(
        {c: zero_if_null(c) for c in _SALES_COLUMNS}
    )

    category_window = Window.partitionBy("category_name").orderBy("order_month")
    ytd_window = Window.partitionBy("category_name", year("order_month")).orderBy(
        "order_month"
    )
    trend_columns = {
        "year_to_date_sales": F.sum("total_sales").over(ytd_window),
        "year_ratio": safe_divide(
            "total_sales", lag("total_sales", 12).over(category_window)
        ),
    }
    return cast_decimals_to_double(filled.withColumns(trend_columns))


def product_rolling_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per product and day sold, with rolling totals over 7 and 28 calendar days.

    Order lines are pre-aggregated, so the window processes one row per product and day.
    """
    lines = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS]).dated_lines(
        "order_day"
    )
    daily = lines.groupBy("product_id", "order_day").agg(
        F.sum("quantity").alias("day_quantity"), F.sum(line_amount()).alias("day_sales")
    )
    product_window = Window.partitionBy("product_id").orderBy("day_no")

    def rolling_sum(column: str, days: int, data_type: str) -> Column:
        """Subtract two cumulative sums, since Spark recomputes a sliding frame for every row."""
        current_total, prior_total = (
            zero_if_null(
                F.sum(column).over(
                    product_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (0, days)
        )
        return current_total.cast(data_type) - prior_total.cast(data_type)

    rolling = daily.withColumn("day_no", unix_date("order_day")).select(
        *daily.columns,
        rolling_sum("day_quantity", 7, "bigint").alias("quantity_7d"),
        rolling_sum("day_quantity", 28, "bigint").alias("quantity_28d"),
        rolling_sum("day_sales", 28, MONEY).alias("sales_28d"),
    )
    return cast_decimals_to_double(rolling)


def top_products_by_category(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top products in each category and their share of category revenue.

    Products are ranked by exact revenue, with ties broken by lowest product_id. The share shows how
    concentrated a category's revenue is in a few products.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, PRODUCTS, CATEGORIES])
    catalogue = data.catalogue("product_name", "category_name")
    product_sales = materialize(
        aggregate_product_sales(data.lines()).join(catalogue, "product_id")
    )
    category_totals = product_sales.groupBy("category_name").agg(
        F.sum("total_sales").alias("category_sales")
    )
    sort_order = [desc("total_sales"), "product_id"]
    top_products = top_per_key(
        product_sales, ["category_name"], sort_order, count, "sales_rank"
    )
    share = safe_divide("total_sales", "category_sales").alias("category_share")
    columns = (
        "category_name",
        "sales_rank",
        "product_id",
        "product_name",
        *_SALES_COLUMNS,
        share,
    )
    return cast_decimals_to_double(
        top_products.join(category_totals, "category_name").select(*columns)
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign ABC classes to all products: A covers the top 80% of revenue, B the next 15%.

    Inventory planning monitors class A closely and class C rarely. Unsold products are included,
    and ties are broken by lowest product_id. Ranking is partitioned to avoid a single-task sort.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, PRODUCTS])
    sales = zero_if_null("total_sales").cast(MONEY)
    product_sales = (
        data.catalogue()
        .join(aggregate_product_sales(data.lines()), "product_id", "left")
        .select(
            "product_id", sales.alias("total_sales"), (-sales).alias("descending_sales")
        )
    )
    ranked = partition_and_order(
        product_sales, [], ["descending_sales", "product_id"]
    ).scan(
        better=sum_preceding(lit(1)),
        better_sales=sum_preceding(col("total_sales"), MONEY),
        all_sales=sum_over_key(col("total_sales")),
    )
    preceding_sales = col("better_sales")
    grand_total = col("all_sales").cast(MONEY)
    class_exprs = (
        when(preceding_sales * 100 < grand_total * threshold, label)
        for label, threshold in _ABC_THRESHOLDS.items()
    )
    return ranked.rows.select(
        "product_id",
        col("total_sales").cast("double"),
        (col("better") + 1).alias("sales_rank"),
        safe_divide(preceding_sales + col("total_sales"), grand_total).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def discount_response(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of order line quantity on discount for each category.

    The fit uses exact per-product sums, so the result does not depend on row order.
    """
    data = RetailData(spark, source, reads=[ORDER_ITEMS, PRODUCTS])
    x = col("discount")
    y = col("quantity").cast("decimal(8,0)")
    terms = {
        "line_count": lit(1),
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": x * y,
        "yy": y * y,
    }
    sum_exprs = (F.sum(term).alias(name) for name, term in terms.items())
    product_sums = data.lines().groupBy("product_id").agg(*sum_exprs)
    categorised = product_sums.join(data.catalogue("category_id"), "product_id")
    moments = categorised.groupBy("category_id").agg(*sum_columns(*terms))
    covariances = moments.withColumns(
        {f"spread_{a}{b}": _scaled_covariance(a, b) for a, b in ("xx", "xy", "yy")}
    )

    slope = safe_divide("spread_xy", "spread_xx")
    return covariances.select(
        "category_id",
        "line_count",
        slope.alias("slope"),
        (safe_divide("y", "line_count") - slope * safe_divide("x", "line_count")).alias(
            "intercept"
        ),
        (slope * safe_divide("spread_xy", "spread_yy")).alias("r_squared"),
    )


def _scaled_covariance(a: str, b: str) -> Column:
    """Compute n * sum(ab) - sum(a) * sum(b) in decimal(38,0), falling back to double on overflow.

    Integer arithmetic yields exactly 0 for a constant column, where doubles leave rounding error.
    """
    scale = {"x": 10_000, "y": 1}

    def to_scaled_integer(column: str, factor: int) -> Column:
        return (col(column) * factor).cast("decimal(38,0)")

    combined_scale = scale[a] * scale[b]
    exact = try_subtract(
        try_multiply(to_scaled_integer(a + b, combined_scale), col("line_count")),
        try_multiply(to_scaled_integer(a, scale[a]), to_scaled_integer(b, scale[b])),
    )
    approximate = col(a + b).cast("double") * col("line_count") - col(a).cast(
        "double"
    ) * col(b)
    return coalesce(exact.cast("double") / combined_scale, approximate)
