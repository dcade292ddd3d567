"""Tests for failure propagation, failure isolation and resuming of gated runs."""

import json
from pathlib import Path

import pytest

from shelfgate import jobs
from shelfgate.reports import publishing
from shelfgate.schema import EXPORTS
from tests.comparison import to_multiset
from tests.sample_tables import (
    read_csv_rows,
    to_csv_text,
    make_source,
    make_valid_tables,
    write_tables,
)
from tests.test_reports import EXPECTED_REPORTS

SALES_REPORTS = {"category_sales_analysis", "product_sales_analysis"}
STOCK_REPORTS = {"category_stocks_analysis", "product_stocks_analysis"}
BLOCKED_BY = {
    "brands": {"products", "order_items", "stocks", *SALES_REPORTS, *STOCK_REPORTS},
    "categories": {"products", "order_items", "stocks", *SALES_REPORTS, *STOCK_REPORTS},
    "products": {"order_items", "stocks", *SALES_REPORTS, *STOCK_REPORTS},
    "stores": {"staffs", "stocks", *STOCK_REPORTS},
    "staffs": set(),
    "stocks": STOCK_REPORTS,
    "customers": {"customer_orders", "order_items", *SALES_REPORTS},
    "customer_orders": {"order_items", *SALES_REPORTS},
    "order_items": SALES_REPORTS,
}
INVALID_ORDER_ITEM = (2, 2, 1, "0", "10", "0")


def get_tasks_with_status(statuses, status):
    return {row.task for row in statuses if row.status == status}


def read_files(directory):
    return {file.name: file.read_bytes() for file in Path(directory).iterdir()}


def read_logged_reasons(output_dir):
    lines = (line for file in output_dir.glob("runs/*/*.json") for line in file.open())
    return {entry["task"]: entry["reason"] for entry in map(json.loads, lines)}


@pytest.fixture
def csv_dir(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for table in EXPORTS:
        (export_dir / table.file_name).write_text(
            to_csv_text(table.columns, make_valid_tables()[table.name])
        )
    return export_dir


@pytest.fixture(scope="module")
def runs_with_one_empty_table(run_ahead, spark):
    def run_with_empty_table(table):
        source = make_source(spark, **make_valid_tables() | {table: []})
        return jobs.validate_all_tables(spark, source).collect()

    return run_ahead(
        "test_a_failure_blocks_what_needs_it_and_nothing_else", run_with_empty_table
    )


@pytest.mark.parametrize("table", BLOCKED_BY)
def test_a_failure_blocks_what_needs_it_and_nothing_else(
    request, runs_with_one_empty_table, table
):
    statuses = runs_with_one_empty_table[request.node.name].result()
    assert get_tasks_with_status(statuses, "failed") == {table}
    assert get_tasks_with_status(statuses, "upstream_failed") == BLOCKED_BY[table]
    assert len(get_tasks_with_status(statuses, "success")) == 12 - len(
        BLOCKED_BY[table]
    )


def test_valid_csv_exports_produce_all_four_reports(spark, csv_dir, tmp_path):
    statuses = jobs.validate_all_tables(spark, str(csv_dir), str(tmp_path))
    counts = {name: len(rows) for name, rows in make_valid_tables().items()}
    counts |= {name: len(rows) - 1 for name, rows in EXPECTED_REPORTS.items()}
    assert set(to_multiset(statuses)) == {
        (task, "success", count) for task, count in counts.items()
    }
    assert {
        name: read_csv_rows(tmp_path / name) for name in EXPECTED_REPORTS
    } == EXPECTED_REPORTS


def test_unreadable_inputs_log_a_failure_reason_per_table(spark, csv_dir, tmp_path):
    source = {table.name: str(csv_dir) for table in EXPORTS} | {
        "brands": str(tmp_path / "nowhere")
    }
    (csv_dir / "categories.csv").write_text("category_id,name\n1,Locks\n")
    (csv_dir / "stores.csv").write_text("store_id,store_name\n1,\n1,East\n")
    # Simulate a corrupt Parquet file.
    (csv_dir / "customers.parquet").write_text("not Parquet")
    jobs.validate_all_tables(spark, source, str(tmp_path))

    reasons = read_logged_reasons(tmp_path)
    assert len(reasons) == 13
    assert "no brands.parquet or brands.csv" in reasons["brands"]
    assert "categories lacks category_name" in reasons["categories"]
    assert "not_null(store_name): 1; unique(store_id): 1" in reasons["stores"]
    assert "customers.parquet" in reasons["customers"]
    assert reasons["products"] == "needs brands, categories"


@pytest.mark.parametrize(
    ("job", "level"),
    [
        (jobs.weekly_category_analysis, "category"),
        (jobs.daily_product_analysis, "product"),
    ],
)
def test_blocked_report_preserves_previous_output(spark, tmp_path, job, level):
    sales = f"{level}_sales_analysis"
    stocks = f"{level}_stocks_analysis"
    first_run = job(spark, make_source(spark, **make_valid_tables()), str(tmp_path))
    assert set(to_multiset(first_run.select("report", "status"))) == {
        ("sales", "published"),
        ("stocks", "published"),
    }
    previous_sales_files = read_files(tmp_path / sales)

    updated_tables = make_valid_tables() | {
        "order_items": [INVALID_ORDER_ITEM],
        "stocks": [(1, 1, "99")],
    }
    second_run = job(spark, make_source(spark, **updated_tables), str(tmp_path))
    assert set(
        to_multiset(second_run.select("report", "status", "total_quantity"))
    ) == {
        ("sales", "blocked", None),
        ("stocks", "published", 99),
    }
    assert read_files(tmp_path / sales) == previous_sales_files
    assert len(read_csv_rows(tmp_path / stocks)) == 2
    assert {report_dir.name for report_dir in tmp_path.glob("*_analysis")} == {
        sales,
        stocks,
    }


def test_resume_reruns_only_unsuccessful_tasks(spark, tmp_path):
    exports = write_tables(
        tmp_path / "exports",
        make_valid_tables() | {"order_items": [INVALID_ORDER_ITEM]},
    )
    jobs.validate_all_tables(spark, exports, str(tmp_path), run_id="monday")
    previous_stock_files = read_files(tmp_path / "product_stocks_analysis")

    corrected = make_source(spark, order_items=make_valid_tables()["order_items"])
    # The resumed run does not need the omitted tables.
    source = corrected | {"products": exports, "categories": exports}
    attempts = jobs.resume_run(
        spark.newSession(), source, str(tmp_path), "monday"
    ).collect()

    second_attempt = [row for row in attempts if row.attempt == 2]
    assert len(attempts) == 26
    assert get_tasks_with_status(second_attempt, "success") == {
        "order_items",
        *SALES_REPORTS,
    }
    assert len(get_tasks_with_status(second_attempt, "kept")) == 10
    assert read_files(tmp_path / "product_stocks_analysis") == previous_stock_files
    assert {
        name: read_csv_rows(tmp_path / name) for name in EXPECTED_REPORTS
    } == EXPECTED_REPORTS


def test_resume_retries_interrupted_report_writes(spark, tmp_path, monkeypatch):
    source = make_source(spark, **make_valid_tables())
    publish = publishing.publish_csv
    with monkeypatch.context() as patch:
        failing_filter = "raise_error('stopped ' || total_quantity) IS NULL"
        patch.setattr(
            publishing,
            "publish_csv",
            lambda df, path: publish(df.where(failing_filter), path),
        )
        first_attempt = jobs.validate_all_tables(
            spark, source, str(tmp_path), "monday"
        ).collect()
    assert (
        get_tasks_with_status(first_attempt, "failed") == SALES_REPORTS | STOCK_REPORTS
    )
    assert not list(tmp_path.glob("*_analysis"))

    second_attempt = (
        jobs.resume_run(spark, source, str(tmp_path), "monday")
        .where("attempt = 2")
        .collect()
    )
    assert (
        get_tasks_with_status(second_attempt, "success")
        == SALES_REPORTS | STOCK_REPORTS
    )


def test_rerun_with_same_run_id_revalidates(spark, tmp_path):
    valid, invalid = (
        make_source(spark, **make_valid_tables() | overrides)
        for overrides in ({}, {"brands": []})
    )
    jobs.validate_all_tables(spark, valid, str(tmp_path), "monday")
    rerun = jobs.validate_all_tables(spark, invalid, str(tmp_path), "monday").collect()
    assert (
        get_tasks_with_status(rerun, "failed"),
        get_tasks_with_status(rerun, "kept"),
    ) == ({"brands"}, set())
    # The first attempt's results are stale, so resuming must not reuse them.
    resumed = (
        jobs.resume_run(spark, invalid, str(tmp_path), "monday")
        .where("attempt = 3")
        .collect()
    )
    assert get_tasks_with_status(resumed, "failed") == {"brands"}
    assert get_tasks_with_status(resumed, "kept") == get_tasks_with_status(
        rerun, "success"
    )


def test_malformed_records_fail_gated_run_and_are_quarantined_by_other_jobs(
    spark, csv_dir, tmp_path
):
    with (csv_dir / "order_items.csv").open("a") as order_items_file:
        order_items_file.write("2,2,1,1,1,5,0\n")
    with (csv_dir / "categories.csv").open("a") as categories_file:
        categories_file.write("3,Bags,Racks\n" * 2)
    statuses = jobs.validate_all_tables(spark, str(csv_dir)).collect()
    assert get_tasks_with_status(statuses, "failed") == {"categories"}

    counts = jobs.quarantine_bad_rows(spark, str(csv_dir), str(tmp_path))
    quarantined_counts = set(to_multiset(counts.where("outcome != 'accepted'")))
    assert quarantined_counts == {
        ("order_items", "malformed", 1),
        ("categories", "malformed", 2),
    }
    assert (
        jobs.validate_categories(spark, str(tmp_path / "accepted")).first().table_passed
    )
    jobs.clean_and_publish_reports(spark, str(csv_dir), str(tmp_path))
    assert {
        name: read_csv_rows(tmp_path / name) for name in EXPECTED_REPORTS
    } == EXPECTED_REPORTS
    for subdir in ("quarantine", "lenient/quarantine"):
        quarantined = spark.read.parquet(str(tmp_path / subdir / "order_items.parquet"))
        assert quarantined.select("malformed_record").collect() == [("2,2,1,1,1,5,0",)]


def test_analyses_skip_malformed_records_at_any_scale(either_spark, csv_dir):
    with (csv_dir / "order_items.csv").open("a") as order_items_file:
        order_items_file.write("2,2,1,1,1,5,0\n")
    sales = jobs.product_rolling_sales(either_spark, str(csv_dir))
    assert dict(sales.select("product_id", "day_quantity").collect()) == {
        1: 2,
        2: 1,
        10: 4,
    }


def test_resume_raises_for_unknown_run_id(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no run sunday"):
        jobs.resume_run(spark, {}, str(tmp_path), "sunday")


def test_lenient_run_cleans_quarantines_and_publishes(spark, tmp_path):
    tables = make_valid_tables() | {
        "categories": [(1, "Locks"), (1, "locks "), (2, " LOCKS")]
    }
    tables["order_items"] += [(2, 2, 1, "1", "10", "1.5"), (2, 3, 1, "1", "$5", "0")]
    for _ in range(2):
        jobs.clean_and_publish_reports(
            spark, make_source(spark, **tables), str(tmp_path)
        )

    assert read_csv_rows(tmp_path / "category_sales_analysis")[1:] == [
        ["Locks", "8", "74.49", "0.34"]
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / "lenient/accepted/order_items.parquet")
        ).count()
        == 4
    )
    quarantined = spark.read.parquet(
        str(tmp_path / "lenient/quarantine/order_items.parquet")
    )
    assert quarantined.select("as_exported.list_price", "outcome").collect() == [
        ("$5", "null_value")
    ]
