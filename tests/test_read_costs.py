"""Read amplification tests: inputs are scanned once, and small batches read little state."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from shelfgate import jobs
from shelfgate.operators.itemsets import find_frequent_itemsets
from shelfgate.schema import ORDER_ITEMS
from shelfgate.sources.retail import RetailData
from shelfgate.uploads import ingestion
from shelfgate.uploads.records import get_export_files, parse_file_records
from shelfgate.workspace import materialize
from tests.metrics import observed
from tests.sample_tables import add_file, make_valid_tables, write_tables
from tests.test_uploads import ORDER_ITEM_FILES

FIXED_TIMESTAMP = datetime(2025, 1, 1)
STATE_ROWS = 100_000
SCATTERED_KEYS = random.Random(0).sample(range(STATE_ROWS), 3)


def make_large_catalogue():
    return [(n, "Chain", 1, 1, "2021", "1") for n in range(STATE_ROWS)]


@pytest.mark.parametrize("job", [jobs.upload_gate_status, jobs.ingest_order_item_files])
def test_file_bodies_are_scanned_once(spark_at_scale, tmp_path, job):
    files = [
        (n, upload, name, FIXED_TIMESTAMP, body)
        for n, (upload, name, body) in enumerate(ORDER_ITEM_FILES)
    ]
    source = write_tables(tmp_path / "tables", {"upload_files": files})
    with observed(spark_at_scale) as first_run_metrics:
        job(spark_at_scale, source, tmp_path).collect()
    assert first_run_metrics.rows_scanned("body#") == len(files)
    if job is jobs.ingest_order_item_files:
        with observed(spark_at_scale) as rerun_metrics:
            job(spark_at_scale, source, tmp_path).collect()
        assert not any("body#" in description for description, _ in rerun_metrics.scans)


def test_file_bodies_are_not_shuffled(spark_at_scale, odd_dir, capsys):
    files = get_export_files(RetailData(spark_at_scale, odd_dir), [ORDER_ITEMS])
    claimed_ids = materialize(files.select("file_id"))
    parse_file_records(ingestion._filter_claimed_files(files, claimed_ids)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_feed_scans_do_not_grow_with_month_count(spark, tmp_path):
    updates = [
        (n, 1, n, "1", False, FIXED_TIMESTAMP, datetime(2025, 1 + n % 6, 1))
        for n in range(600)
    ]
    source = write_tables(tmp_path / "tables", {"stocks": [], "stock_updates": updates})
    with observed(spark) as metrics:
        assert jobs.stock_upsert(spark, source, tmp_path).count() == 600
    # One scan stages the feed; the merge and the quarantine each scan the staged months once.
    assert 600 <= metrics.rows_scanned("deleted#") <= 3 * 600


def test_quarantine_parses_each_table_once(spark, tmp_path):
    source = write_tables(tmp_path / "tables", make_valid_tables())
    with observed(spark) as metrics:
        jobs.quarantine_bad_rows(spark, source, tmp_path)
    assert metrics.rows_scanned("discount#") == 3
    assert (
        metrics.rows_scanned("order_status#")
        - metrics.rows_scanned("order_status#", "outcome#")
        == 2
    )


def test_fact_table_loads_multiple_months_in_one_scan(spark, tmp_path):
    source = write_tables(tmp_path / "tables", make_valid_tables())
    with observed(spark) as metrics:
        facts = jobs.sales_fact_table(
            spark, source, tmp_path, ["2024-01", "2024-02", "2024-03"]
        )
    assert (metrics.rows_scanned("discount#"), facts.count()) == (3, 3)


def counts_of(keys):
    return [(key, 1, key, "5", False, FIXED_TIMESTAMP, FIXED_TIMESTAMP) for key in keys]


def lines_of(keys):
    return [(key, 1, key, "1", "1", "0") for key in keys]


@pytest.mark.parametrize(
    ("job", "feed", "state"),
    [
        (jobs.stream_product_stocks, "stock_updates", "update_id#"),
        (jobs.stream_order_totals, "order_items", "line_count#"),
        (jobs.stream_category_sales, "order_items", "category_name#"),
    ],
    ids=["stock", "orders", "catalogue"],
)
def test_small_batch_scans_a_fraction_of_stored_state(
    spark_at_scale, tmp_path, job, feed, state
):
    make_records = counts_of if feed == "stock_updates" else lines_of
    tables = make_valid_tables() | {"products": make_large_catalogue()}
    tables.pop(feed, None)
    source = write_tables(tmp_path / "tables", tables)
    add_file(source, feed, make_records(range(STATE_ROWS)))
    job(spark_at_scale, source, tmp_path)
    add_file(source, feed, make_records(SCATTERED_KEYS))
    with observed(spark_at_scale) as metrics:
        job(spark_at_scale, source, tmp_path)
    assert 0 < metrics.rows_scanned(state) < STATE_ROWS / 3


def test_many_large_baskets_are_counted_exactly_without_enumerating_pairs(spark):
    # 500 baskets hold 1,500 items each, and each item is in three. Only ten items co-occur in all three.
    item = col("id") % 250_000
    start, gap = item % 500, floor(item / 500)
    offsets = array(lit(0), 1 + gap % 25, 26 + floor(gap / 25))
    basket = (start + offsets[floor(col("id") / 250_000).cast("int")]) % 500
    noise_items = spark.range(750_000).select(
        basket.alias("basket"), item.alias("item")
    )
    cooccurring_items = spark.range(30).select(
        100 + 200 * (col("id") % 3) - 1, -1 - col("id") % 10
    )
    with observed(spark) as metrics:
        itemsets = find_frequent_itemsets(
            materialize(noise_items.union(cooccurring_items)), 3, max_size=3
        ).collect()
    assert (
        sorted((row.set_size, row.baskets) for row in itemsets)
        == [(2, 3)] * 45 + [(3, 3)] * 120
    )
    assert all(row.item_2 < 0 for row in itemsets)
    assert metrics.rows_scanned("item_2#") < 0.02 * 500 * 1_500**2 / 2


def make_basket_order_items(baskets):
    return [
        (order_id, 1, p, "1", "1", "0")
        for order_id, basket in enumerate(baskets)
        for p in basket
    ]


def test_product_pairs_reuse_per_order_and_per_product_counts(spark_at_scale, tmp_path):
    order_items = make_basket_order_items(
        [[n % 5, 5 + n % 5] for n in range(5_000)] + [range(40)] * 2
    )
    source = write_tables(tmp_path, {"order_items": order_items})
    with observed(spark_at_scale) as metrics:
        assert len(jobs.products_bought_together(spark_at_scale, source).collect()) == 5
    assert metrics.rows_scanned() < 12 * len(order_items)


def test_product_pairs_count_each_order_once_despite_duplicate_or_invalid_items(
    either_spark, tmp_path
):
    # Products 2 and 3 are the less frequent items of their pairs; 99 is below minimum support.
    baskets = [[1, 2], [1, 2, 2], [3, 4], [3, 4], [1], [4], [4], [99], range(40)]
    # Synthetic order items with a null ID or an unparseable quantity.
    invalid_items = [
        (None, 1, 1, "1", "1", "0"),
        (50, 1, None, "1", "1", "0"),
        (4, 1, 2, "two", "1", "0"),
    ]

    def compute_pairs(subdir, order_items):
        source = write_tables(tmp_path / subdir, {"order_items": order_items})
        return sorted(
            map(tuple, jobs.products_bought_together(either_spark, source).collect())
        )

    assert compute_pairs(
        "mixed", make_basket_order_items(baskets) * 2 + invalid_items
    ) == [
        (1, 2, 3, 3 / 4, 1.0, 3 / 4 * 9 / 3),
        (3, 4, 3, 1.0, 3 / 5, 9 / 5),
    ]
    assert compute_pairs("odd", invalid_items) == []
