"""Tests for idempotent ingestion of dealer files and publishing reports for valid uploads."""

from datetime import datetime

import pytest

from shelfgate import jobs
from shelfgate.schema import EXPORTS
from shelfgate.sources.batch_tables import BatchTable
from shelfgate.uploads import ingestion
from tests.comparison import to_multiset
from tests.sample_tables import (
    read_csv_rows,
    to_csv_text,
    make_source,
    make_valid_tables,
)
from tests.test_reports import EXPECTED_REPORTS

HEADER = "order_id,item_id,product_id,quantity,list_price,discount\n"
ORDER_ITEM_FILES = [
    (
        1,
        "order_items.csv",
        f"{HEADER}1,1,7.0,2,9.99,0\n1,2,7,0,$5,0\n\n1,3,7,1,1,0,extra\n",
    ),
    (2, "order_items.csv", "order_id,quantity,item_id,product_id\n1,1,1,1\n"),
    (3, "order_items.csv", f"{HEADER}5,1,1,1,1,0\n"),
]


def make_upload_source(spark, files):
    rows = [
        (file_id, upload_id, name, datetime(2025, 1, 1), body)
        for file_id, (upload_id, name, body) in enumerate(files)
    ]
    return make_source(spark, upload_files=rows)


def make_upload_files(upload_id, tables):
    return [
        (upload_id, t.file_name, to_csv_text(t.columns, tables[t.name]))
        for t in EXPORTS
    ]


def test_ingestion_loads_files_once_and_quarantines_invalid_records(spark, tmp_path):
    for file_count in (2, 3, 3):
        result_df = jobs.ingest_order_item_files(
            spark, make_upload_source(spark, ORDER_ITEM_FILES[:file_count]), tmp_path
        )
    assert to_multiset(
        result_df.select("upload_id", "record_no", "outcome")
    ) == dict.fromkeys(
        [(1, 1, "loaded"), (1, 2, "rejected"), (1, 3, "malformed"), (3, 1, "loaded")], 1
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "order_items" / name))

    assert read_output("loaded").count() == 2
    assert sorted(read_output("quarantine").select("file_id", "fields").collect()) == [
        (0, ["1", "2", "7", "0", "$5", "0"]),
        (0, ["1", "3", "7", "1", "1", "0", "extra"]),
    ]
    skipped_df = (
        read_output("files").where("skipped").select("upload_id", "missing_columns")
    )
    assert skipped_df.collect() == [(2, "discount,list_price")]


def test_ingestion_resumes_after_partial_failure(spark, tmp_path, monkeypatch):
    source = make_upload_source(spark, ORDER_ITEM_FILES)
    original_add = BatchTable.add

    def fail_on_quarantine_write(table, df, batch):
        if "fields" in table.read().columns:
            raise OSError("stopped")
        original_add(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BatchTable, "add", fail_on_quarantine_write)
        jobs.ingest_order_item_files(spark, source, tmp_path)
    resumed_df = jobs.ingest_order_item_files(spark, source, tmp_path)
    assert to_multiset(resumed_df) == to_multiset(
        jobs.ingest_order_item_files(spark, source)
    )


def test_ingestion_loads_all_files_across_multiple_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    expected = to_multiset(jobs.ingest_product_files(spark, odd_dir))
    monkeypatch.setattr(ingestion, "_FILES_PER_BATCH", 25)
    assert to_multiset(jobs.ingest_product_files(spark, odd_dir, tmp_path)) == expected
    assert len(list(tmp_path.glob("products/claims/batch=*"))) == 3


def test_cleaning_checks_report_first_failure_reason(spark):
    person_cols = "first_name,last_name,email"
    cases = [
        ("brands.csv", "\n", 0, "no_header", None),
        ("brands.csv", "brand_id\n1,x\n", 1, "malformed", None),
        ("stores.csv", "store_id,store_name\n1,\n", 1, "missing_column", None),
        (
            *("stocks.csv", "shelf,quantity,store_id,quantity\n,1,x,y\n2,1\n"),
            *(2, "null_value", "shelf,store_id,quantity"),
        ),
        (
            "brands.csv",
            "brand_id,brand_name,note\n7,a\n7.0,b\n",
            2,
            "duplicate_id",
            None,
        ),
        (
            "staffs.csv",
            f"staff_id,{person_cols}\n1,a,b,X\n2,a,b, x\n",
            2,
            "duplicate_email",
            None,
        ),
        ("stocks.csv", "quantity\n-1\n", 1, "out_of_range", None),
        ("customers.csv", f"customer_id,{person_cols}\n", 0, "passed", None),
    ]
    source = make_upload_source(
        spark, [(upload_id, *case[:2]) for upload_id, case in enumerate(cases)]
    )
    actual = sorted(jobs.upload_cleaning_checks(spark, source).collect())
    assert [row[3:] for row in actual] == [case[2:] for case in cases]


def test_cleaned_files_keep_all_columns_and_are_not_overwritten_by_invalid_uploads(
    spark, tmp_path
):
    def read_cleaned_files():
        cleaned_df = spark.read.parquet(
            str(tmp_path / "cleaned_uploads/upload_files.parquet")
        )
        return sorted(cleaned_df.select("upload_id", "body").collect())

    header = "note,brand_name,brand_id,brand_name\n"
    initial_files = [
        (1, "brands.csv", f'{header}" a,\r\nb", o\'neil,7.0,as is\r\n'),
        (2, "stocks.csv", "quantity\n+2.0"),
    ]
    cells_df = jobs.clean_upload_files(
        spark, make_upload_source(spark, initial_files), tmp_path
    )
    assert sorted(cells_df.drop("time_value").collect()) == [
        (0, 1, 1, "note", " a,\r\nb", None),
        (0, 1, 2, "brand_name", "O'Neil", None),
        (0, 1, 3, "brand_id", "7.0", None),
        (0, 1, 4, "brand_name", "as is", None),
        (1, 1, 1, "quantity", None, 2),
    ]
    expected_brands = (1, f'{header}" a,\r\nb",O\'Neil,7.0,as is\n')
    assert read_cleaned_files() == [expected_brands, (2, "quantity\n2\n")]
    reuploaded_files = [
        (1, "brands.csv", "brand_id\n"),
        (2, "stocks.csv", "quantity\n5\n4"),
    ]
    jobs.clean_upload_files(
        spark, make_upload_source(spark, reuploaded_files), tmp_path
    )
    assert read_cleaned_files() == [expected_brands, (2, "quantity\n5\n4\n")]


def test_reports_include_only_dealers_whose_required_files_are_valid(spark, tmp_path):
    files = [
        *make_upload_files(1, make_valid_tables() | {"stocks": [(1, 1, "-1")]}),
        *make_upload_files(2, make_valid_tables()),
        *make_upload_files(10, make_valid_tables() | {"customers": []}),
    ]
    jobs.upload_gate_status(spark, make_upload_source(spark, files), tmp_path)
    for report, (header, *rows) in EXPECTED_REPORTS.items():
        dealers = ("1", "2") if "sales" in report else ("2", "10")
        expected = [
            ["upload_id", *header],
            *([dealer, *row] for dealer in dealers for row in rows),
        ]
        assert read_csv_rows(tmp_path / "upload_reports" / report) == expected


def test_blocked_dealers_are_recorded(spark, tmp_path):
    files = [
        *make_upload_files(1, make_valid_tables()),
        *make_upload_files(2, make_valid_tables())[1:],
    ]
    report_df = jobs.upload_category_sales(
        spark, make_upload_source(spark, files), tmp_path
    )
    assert to_multiset(report_df.select("upload_id")) == {(1,): 2}
    status_df = spark.read.parquet(
        str(tmp_path / "upload_category_sales/status.parquet")
    )
    assert status_df.dropna().collect() == [(2, "brands", "failed", "no_file")]
