"""Tests for the stored output and pass/fail decisions of validation, cleaning and quarantine."""

from collections import Counter

import pytest

from shelfgate import jobs
from shelfgate.operators.checks import ChecksFailed
from shelfgate.quality.validation import verdict
from shelfgate.schema import EXPORTS, ORDER_ITEMS, MissingColumnsError
from shelfgate.sources.retail import RetailData
from tests.comparison import to_multiset
from tests.sample_tables import (
    read_csv_rows,
    make_source,
    make_edge_case_tables,
    make_valid_tables,
)


def test_validation_result_lists_every_violated_rule(spark):
    order_items = [(1, 1, None, "0", "0", "1.5"), (1, 2, 1, "two", "-1", "1")]
    result = verdict(
        RetailData(spark, make_source(spark, order_items=order_items)), ORDER_ITEMS
    )
    assert result.broken_rules.split("; ") == [
        "not_null(product_id): 1",
        "not_null(quantity): 1",
        "range(quantity): 1",
        "range(list_price): 1",
        "range(discount): 1",
    ]
    with pytest.raises(ChecksFailed, match="order_items breaks not_null"):
        result.raise_if_failed()


def test_validation_raises_on_missing_columns(spark):
    stocks = make_source(spark, stocks=[])["stocks"].select("product_id")
    with pytest.raises(MissingColumnsError, match="stocks lacks store_id, quantity"):
        jobs.validate_stocks(spark, {"stocks": stocks})


@pytest.mark.parametrize(
    ("price", "discount", "valid", "stored"),
    [("0", "0", True, False), (None, "0", False, True), ("5", "1.5", False, True)],
)
def test_validation_and_cleaning_differ_as_documented(
    spark, price, discount, valid, stored
):
    source = make_source(spark, order_items=[(1, 1, 1, "1", price, discount)])
    assert jobs.validate_order_items(spark, source).first().table_passed is valid
    assert jobs.clean_order_items(spark, source).first().published is stored


def test_invalid_table_logs_failed_checks_and_preserves_previous_output(
    spark, tmp_path, caplog
):
    ana, bo = make_valid_tables()["staffs"]
    assert (
        jobs.clean_staffs(spark, make_source(spark, staffs=[ana]), str(tmp_path))
        .first()
        .published
    )
    previous_rows = read_csv_rows(tmp_path / "cleaned/staffs.csv")

    duplicate_email_row = (*bo[:3], " ANA@shop.example", *bo[4:])
    result = jobs.clean_staffs(
        spark, make_source(spark, staffs=[ana, duplicate_email_row]), str(tmp_path)
    )
    assert to_multiset(result.select("email", "published")) == {
        ("ana@shop.example", False): 2
    }
    assert "unique_email(email): 1" in caplog.text
    assert read_csv_rows(tmp_path / "cleaned/staffs.csv") == previous_rows


def test_cleaning_is_idempotent_on_its_own_output(spark, tmp_path):
    def read_cleaned_tables():
        return {
            t.name: sorted(read_csv_rows(tmp_path / f"cleaned/{t.name}.csv"))
            for t in EXPORTS
        }

    jobs.clean_all_tables(
        spark, make_source(spark, **make_valid_tables()), str(tmp_path)
    )
    first_output = read_cleaned_tables()
    assert ["1", "O'Neil 2Wheel"] in first_output["brands"]
    assert first_output["customer_orders"][0][2:4] == ["SHIPPED", "2024-01-05 00:00:00"]

    rerun = jobs.clean_all_tables(spark, str(tmp_path / "cleaned"), str(tmp_path))
    assert all(row.published for row in rerun.collect())
    assert read_cleaned_tables() == first_output


def test_missing_table_does_not_block_cleaning_other_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.clean_all_tables(
            spark, make_source(spark, stocks=[(1, 1, "+2.0")]), str(tmp_path)
        )
    assert read_csv_rows(tmp_path / "cleaned/stocks.csv")[1:] == [["1", "1", "2"]]


def test_quarantine_is_lossless_and_accepted_rows_pass_validation(
    spark, odd_dir, empty_dir, tmp_path
):
    jobs.quarantine_bad_rows(spark, empty_dir, str(tmp_path))
    jobs.quarantine_bad_rows(spark, odd_dir, str(tmp_path))
    for table in EXPORTS:
        accepted = spark.read.parquet(str(tmp_path / f"accepted/{table.name}.parquet"))
        quarantined = spark.read.parquet(
            str(tmp_path / f"quarantine/{table.name}.parquet")
        )
        assert to_multiset(accepted.union(quarantined.drop("outcome"))) == Counter(
            make_edge_case_tables()[table.name]
        )
    statuses = jobs.validate_all_tables(spark, str(tmp_path / "accepted"))
    assert to_multiset(statuses.select("status")) == {("success",): 13}


def test_conflicting_ids_are_detected_despite_hash_collision(spark):
    # These two rows have the same 64-bit hash.
    shared_fields = (1, 1, "Placed", "2024-01-01", None, None)
    orders = [(*shared_fields, 1, 1), (*shared_fields, 2, 7532824408905232593)]
    source = make_source(spark, **make_valid_tables() | {"customer_orders": orders})
    counts = jobs.quarantine_bad_rows(spark, source).where(
        "table_name = 'customer_orders'"
    )
    assert counts.drop("table_name").collect() == [("conflicting_id", 2)]
    assert RetailData(spark, source).dated_orders().isEmpty()


def test_stored_output_preserves_undeclared_columns(spark, tmp_path):
    csv_text = "country.code,brand_id,brand_name,Brand_ID,outcome\n"
    csv_text += "fr,1, abc,x,y\nde,2,d,x,y\nit,2,d,x,y\n"
    (tmp_path / "brands.csv").write_text(csv_text)
    source = make_source(spark, **make_valid_tables()) | {"brands": str(tmp_path)}
    jobs.quarantine_bad_rows(spark, source, str(tmp_path))
    accepted, quarantined = (
        spark.read.parquet(str(tmp_path / subdir / "brands.parquet"))
        for subdir in ("accepted", "quarantine")
    )
    assert accepted.columns == [
        "country.code",
        "brand_id",
        "brand_name",
        "Brand_ID.1",
        "outcome.1",
    ]
    assert accepted.collect() == [("fr", 1, " abc", "x", "y")]
    assert {(row[0], row.outcome) for row in quarantined.collect()} == {
        ("de", "conflicting_id"),
        ("it", "conflicting_id"),
    }
    cleaned = jobs.clean_brands(spark, str(tmp_path / "accepted"), str(tmp_path))
    assert cleaned.collect() == [(1, "Abc", True)]
    stored_rows = read_csv_rows(tmp_path / "cleaned/brands.csv")
    assert stored_rows == [accepted.columns, ["fr", "1", "Abc", "x", "y"]]


def test_null_in_undeclared_column_rejects_stocks_when_checking_all_columns(
    spark, tmp_path
):
    (tmp_path / "stocks.csv").write_text(
        "store_id,product_id,quantity,shelf\n1,1,1,a\n1,2,1,\n"
    )
    assert jobs.clean_stocks(spark, str(tmp_path)).first().published
    assert (
        not jobs.clean_stocks(spark, str(tmp_path), all_columns=True).first().published
    )


def test_typed_accepted_rows_give_the_same_result_without_parsing(
    spark, odd_dir, tmp_path, capsys
):
    jobs.quarantine_bad_rows(spark, odd_dir, str(tmp_path), typed=True)
    accepted_dir = str(tmp_path / "accepted")
    assert to_multiset(jobs.store_analysis(spark, accepted_dir)) == to_multiset(
        jobs.store_analysis(spark, odd_dir)
    )
    assert jobs.validate_order_items(spark, accepted_dir).first().table_passed
    RetailData(spark, accepted_dir).lines().explain()
    assert "RLIKE" not in capsys.readouterr().out
