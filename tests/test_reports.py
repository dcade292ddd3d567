"""Tests for the four standard reports and their CSV output."""

import pytest

from shelfgate import jobs
from shelfgate.schema import MissingColumnsError
from tests.comparison import to_multiset
from tests.sample_tables import read_csv_rows, make_source, make_valid_tables

EXPECTED_REPORTS = {
    "category_sales_analysis": [
        ["category_name", "total_quantity", "total_sales", "avg_discount"],
        ["Locks", "6", "34.50", "0.18"],
        ['Wheels, 20"', "1", "39.99", "0.00"],
    ],
    "category_stocks_analysis": [
        ["category_name", "total_quantity", "store_coverage", "unique_products"],
        ["Locks", "5", "2", "2"],
        ['Wheels, 20"', "7", "1", "1"],
    ],
    "product_sales_analysis": [
        ["product_id", "product_name", "total_quantity", "total_sales", "avg_discount"],
        ["1", "Chain", "2", "18.00", "0.10"],
        ["2", "Rim", "1", "39.99", "0.00"],
        ["10", "Cable", "4", "16.50", "0.25"],
    ],
    "product_stocks_analysis": [
        [
            "product_id",
            "product_name",
            "total_quantity",
            "store_coverage",
            "avg_stock_per_store",
        ],
        ["1", "Chain", "3", "2", "1.50"],
        ["2", "Rim", "7", "1", "7.00"],
        ["10", "Cable", "2", "1", "2.00"],
    ],
}


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_overwrites_output_sorted_by_key(spark_at_scale, tmp_path, report):
    source = make_source(spark_at_scale, **make_valid_tables())
    for _ in range(2):
        getattr(jobs, report)(spark_at_scale, source, str(tmp_path))
    assert read_csv_rows(tmp_path / report) == EXPECTED_REPORTS[report]


def test_empty_report_includes_header(spark, empty_dir, tmp_path):
    jobs.category_stocks_analysis(spark, empty_dir, str(tmp_path))
    report = "category_stocks_analysis"
    assert read_csv_rows(tmp_path / report) == EXPECTED_REPORTS[report][:1]


def test_all_missing_columns_are_reported_before_writing(spark, tmp_path):
    source = make_source(spark, **make_valid_tables())
    source["order_items"] = source["order_items"].drop(
        "discount", "quantity", "item_id"
    )
    source["products"] = source["products"].drop("list_price", "brand_id")
    with pytest.raises(MissingColumnsError) as exc_info:
        jobs.category_sales_analysis(spark, source, str(tmp_path))
    expected = {"order_items": ["quantity", "discount"], "products": ["list_price"]}
    assert exc_info.value.missing == expected
    assert not list(tmp_path.iterdir())


def test_rounds_half_to_even_on_exact_values(spark):
    order_items = [
        (1, 1, 1, "1", "2.675", "0"),
        (1, 2, 2, "1", "2.665", "0"),
        (1, 3, 10, "1", "1", "0.125"),
    ]
    source = make_source(
        spark, products=make_valid_tables()["products"], order_items=order_items
    )
    report_df = jobs.product_sales_analysis(spark, source).select(
        "total_sales", "avg_discount"
    )
    assert set(to_multiset(report_df)) == {(2.68, 0.0), (2.66, 0.0), (0.88, 0.12)}
