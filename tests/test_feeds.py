"""Tests that stored tables do not depend on how a feed is batched, ordered or replayed."""

import random
from datetime import datetime

import pytest

from shelfgate import jobs
from tests.comparison import to_multiset
from tests.sample_tables import make_source, make_edge_case_tables, make_valid_tables


def test_stale_stock_updates_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, tmp_path
):
    def upsert(*updates):
        stocks = [(1, 1, "2"), (1, 1, "3"), (1, 2, "4")]
        source = make_source(spark, stocks=stocks, stock_updates=updates)
        return set(to_multiset(jobs.stock_upsert(spark, source, tmp_path)))

    january, february, march = (datetime(2025, month, 5) for month in (1, 2, 3))
    assert upsert() == {(1, 1, 5, None), (1, 2, 4, None)}
    newer = (1, 1, 1, None, True, february, february), (
        2,
        1,
        2,
        "0",
        None,
        february,
        february,
    )
    assert upsert(*newer) == {(1, 2, 0, 2)}
    stale = (3, 1, 1, "9", False, january, march), (4, 1, 2, "9", False, january, march)
    invalid = (5, 1, 2, "-1", False, march, march)
    assert upsert(*stale, invalid, invalid) == {(1, 2, 0, 2)}

    paths_before_replay = set(tmp_path.rglob("*"))
    assert upsert(*newer, *stale, invalid, invalid) == {(1, 2, 0, 2)}
    assert set(tmp_path.rglob("*")) == paths_before_replay
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine/stock_updates/*")
    ) == {invalid: 1}


@pytest.mark.parametrize(
    ("job", "export", "feed"),
    [
        (jobs.stock_upsert, "stocks", "stock_updates"),
        (jobs.product_upsert, "products", "product_updates"),
    ],
)
def test_overlapping_batches_match_single_batch_upsert(
    spark, odd_dir, tmp_path, job, export, feed
):
    updates = make_edge_case_tables()[feed]
    random.Random(0).shuffle(updates)
    for batch in (updates[100:], updates[:150]):
        result_df = job(
            spark, {export: odd_dir} | make_source(spark, **{feed: batch}), tmp_path
        )
    assert to_multiset(result_df) == to_multiset(job(spark, odd_dir))


def test_delivery_merges_are_idempotent_and_match_full_load(spark, odd_dir, tmp_path):
    def merge_delivery(lines, subdir, delivery_id):
        source = {"products": odd_dir} | make_source(spark, order_items=lines)
        return to_multiset(
            jobs.merge_sales_delivery(
                spark, source, str(tmp_path / subdir), delivery_id
            )
        )

    lines = make_edge_case_tables()["order_items"]
    first_result = merge_delivery(lines[:90], "parts", "march")
    assert merge_delivery(lines[:90], "parts", "march") == first_result
    assert merge_delivery(lines[90:], "parts", "april") == merge_delivery(
        lines, "whole", "all"
    )
    assert merge_delivery(lines[:90], "parts", "march") == first_result


def test_fact_table_partition_overwrite_preserves_other_months(spark, tmp_path):
    tables = make_valid_tables()
    tables["order_items"].append((99, 1, 1, "5", "1", "0"))
    jobs.sales_fact_table(spark, make_source(spark, **tables), tmp_path)
    january_files = set(tmp_path.glob("sales_facts.parquet/order_month=2024-01/*"))

    corrected_source = make_source(
        spark, **tables | {"order_items": [(2, 1, 10, "40", "5.50", "0")]}
    )
    facts_df = jobs.sales_fact_table(
        spark, corrected_source, tmp_path, months=["2024-02"]
    )
    assert set(to_multiset(facts_df.select("order_id", "quantity"))) == {
        (1, 1),
        (1, 2),
        (2, 40),
        (99, 5),
    }
    assert facts_df.count() == 4
    assert (
        january_files
        and set(tmp_path.glob("sales_facts.parquet/order_month=2024-01/*"))
        == january_files
    )
    with pytest.raises(ValueError, match="YYYY-MM"):
        jobs.sales_fact_table(spark, corrected_source, tmp_path, months=["February"])
