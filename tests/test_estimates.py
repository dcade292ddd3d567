"""Compare sketch estimates with exact results on edge cases and data exceeding sketch capacity."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfgate import jobs
from shelfgate.crosscheck import with_views
from tests.comparison import to_multiset, run_sql, to_tuples
from tests.sample_tables import make_source, make_valid_tables

LARGE_ROW_COUNT = 120_000


def run_exact_query(query, data_dir):
    return to_tuples(run_sql(with_views(query), data_dir))


def is_near(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write tables with hot keys and product and customer cardinality far above sketch capacity."""
    data_dir = tmp_path_factory.mktemp("large")
    skewed_product_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 199 = 1 THEN 1 WHEN id % 130 = 2 THEN 2 ELSE id END"
    column_overrides = {
        "products": {"product_id": "id", "category_id": "1 + id % 2"},
        "stocks": {"product_id": "id", "store_id": "id % 50000"},
        "customer_orders": {
            "order_id": "id",
            "customer_id": "id % 70001",
            "store_id": "id % 2",
            "order_date": "string(date '2023-11-01' + int(id % 90))",
        },
        "order_items": {
            "order_id": "id",
            "product_id": skewed_product_expr,
            "list_price": "string(id * id % 9973)",
        },
    }
    for name, df in make_source(spark, **make_valid_tables()).items():
        if name in column_overrides:
            template_row = df.first().asDict()
            columns = {column: lit(value) for column, value in template_row.items()}
            columns |= {
                column: F.expr(expr) for column, expr in column_overrides[name].items()
            }
            df = spark.range(LARGE_ROW_COUNT).withColumns(columns).to(df.schema)
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(params=["odd_dir", "empty_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_category_stock_estimates(spark, folder):
    exact_rows = run_exact_query(
        """SELECT category_name, sum(quantity), count(DISTINCT store_id), count(DISTINCT product_id)
        FROM accepted_stocks JOIN accepted_products USING (product_id)
        JOIN accepted_categories USING (category_id) GROUP BY ALL""",
        folder,
    )
    estimates = jobs.approx_category_stocks(spark, folder).collect()
    for row, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert row[:2] == expected[:2]
        assert all(map(is_near, row[2:], expected[2:]))


def test_reach_estimates_count_distinct_customers_per_period(spark, folder):
    exact_rows = run_exact_query(
        """SELECT category_id, period, count(*), count(DISTINCT customer_id)
        FROM dated_lines JOIN accepted_products USING (product_id),
            unnest([strftime(order_day, '%Y-%m'), strftime(order_day, '%Y'), 'all']) AS p (period)
        GROUP BY ALL""",
        folder,
    )
    estimates = jobs.approx_category_reach(spark, folder).collect()
    for row, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert row[:3] == expected[:3]
        assert is_near(row.customer_estimate, expected[3])


@pytest.mark.parametrize(
    ("job", "table", "exact_column"),
    [
        (jobs.approx_category_stocks, "stocks", "total_quantity"),
        (jobs.approx_category_reach, "order_items", "line_count"),
    ],
)
def test_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, large_dir, job, table, exact_column
):
    df = spark.read.parquet(f"{large_dir}/{table}.parquet")
    source = dict.fromkeys(make_valid_tables(), large_dir) | {
        table: df.union(df).repartition(3)
    }
    doubled_df, original_df = (
        job(spark, tables).drop(exact_column) for tables in (source, large_dir)
    )
    assert to_multiset(doubled_df) == to_multiset(original_df)


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values_by_store = defaultdict(list)
    orders = run_exact_query(
        """SELECT store_id, sum(amount) FROM accepted_lines JOIN accepted_orders USING (order_id)
        WHERE store_id IS NOT NULL GROUP BY store_id, order_id""",
        folder,
    )
    for store_id, value in sorted(orders):
        values_by_store[store_id].append(float(value))

    estimates = sorted(jobs.approx_order_value_quantiles(spark, folder).collect())
    assert [row[:2] for row in estimates] == [
        (s, p) for s in values_by_store for p in (25, 50, 75, 90, 99)
    ]
    for store_id, percentile, count, estimate in estimates:
        assert count == len(values_by_store[store_id])
        min_rank = max(math.floor((percentile - 0.5) * count / 100), 1)
        max_rank = min(math.ceil((percentile + 0.5) * count / 100) + 1, count)
        assert (
            values_by_store[store_id][min_rank - 1]
            <= estimate
            <= values_by_store[store_id][max_rank - 1]
        )


def test_best_sellers_have_full_recall_and_bounded_count_error(spark, folder):
    line_counts = dict(
        run_exact_query(
            "SELECT product_id, count(*) FROM accepted_lines GROUP BY ALL", folder
        )
    )
    total = sum(line_counts.values())
    estimates = jobs.approx_best_sellers(spark, folder).collect()
    assert {row.product_id for row in estimates} >= {
        p for p in line_counts if line_counts[p] >= 0.005 * total
    }
    for product_id, estimate, total_lines in estimates:
        assert total_lines == total
        assert line_counts[product_id] >= 0.004 * total
        assert abs(estimate - line_counts[product_id]) <= 0.001 * total
