"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from shelfgate import jobs
from shelfgate.crosscheck import load_sql_statements
from shelfgate.session import create_small_df
from shelfgate.streaming.runner import UpsertTable, TriggerConfig
from shelfgate.streaming.uploads import open_ready_uploads_log
from tests.comparison import assert_same_rows, to_multiset, run_sql
from tests.sample_tables import (
    add_file,
    make_edge_case_tables,
    make_valid_tables,
    write_tables,
)

STREAMING_INPUTS = {
    "stream_category_sales": ["order_items"],
    "stream_order_item_checks": ["order_items"],
    "stream_order_totals": ["order_items", "customer_orders"],
    "stream_product_stocks": ["stock_updates"],
    "stream_stock_activity": ["stock_updates"],
    "stream_upload_arrivals": ["upload_files"],
}


def remove_last_commit(output):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commit_dirs = list(output.glob("live/checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture(scope="module")
def interrupted_runs(run_ahead, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restart(job):
        tables = make_edge_case_tables()
        input_dir = root / job / "arriving"
        output = root / job / "output"
        source = {
            name: str(input_dir) if name in STREAMING_INPUTS[job] else odd_dir
            for name in tables
        }
        for name in STREAMING_INPUTS[job]:
            random.Random(name).shuffle(tables[name])
        for parts in ([0, 1], [2]):
            if output.exists():
                remove_last_commit(output)
            for name in STREAMING_INPUTS[job]:
                for part in parts:
                    add_file(input_dir, name, tables[name][part::3])
            result = getattr(jobs, job)(
                spark, source, output, TriggerConfig(max_files=1)
            ).toArrow()
        return result, getattr(jobs, job)(spark, source, output).toArrow(), output

    return run_ahead(
        "test_a_stream_survives_a_crash_between_store_and_commit", run_with_restart
    )


@pytest.mark.parametrize("job", STREAMING_INPUTS)
def test_a_stream_survives_a_crash_between_store_and_commit(
    request, interrupted_runs, spark, odd_dir, job
):
    resumed_result, rerun_result, output = interrupted_runs[request.node.name].result()
    expected = run_sql(load_sql_statements()[job], odd_dir)
    assert_same_rows(resumed_result, expected)
    assert_same_rows(rerun_result, expected)
    if job == "stream_upload_arrivals":
        completed_uploads = expected.select(["upload_id", "completed_at"]).drop_null()
        assert_same_rows(
            open_ready_uploads_log(spark, str(output)).read().toArrow(),
            completed_uploads,
        )


def test_product_is_removed_from_report_when_last_stock_record_is_deleted(
    spark, tmp_path
):
    source = write_tables(tmp_path / "tables", make_valid_tables())
    output = tmp_path / "output"
    (tmp_path / "tables/stock_updates.parquet").mkdir()

    def run_report():
        return set(to_multiset(jobs.stream_product_stocks(spark, source, output)))

    assert run_report() == {(1, 3, 2, 1.5), (2, 7, 1, 7.0), (10, 2, 1, 2.0)}
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 2, 1)
    add_file(source, "stock_updates", [(1, 1, 2, None, True, later_ts, later_ts)])
    assert run_report() == {(1, 3, 2, 1.5), (10, 2, 1, 2.0)}
    add_file(source, "stock_updates", [(2, 1, 2, "5", False, earlier_ts, later_ts)])
    assert run_report() == {(1, 3, 2, 1.5), (10, 2, 1, 2.0)}


def test_accepts_streaming_dataframe_as_source(spark, tmp_path):
    add_file(tmp_path, "order_items", make_valid_tables()["order_items"])
    path = str(tmp_path / "order_items.parquet")
    stream_df = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    result_df = jobs.stream_order_item_checks(spark, {"order_items": stream_df})
    assert result_df.collect() == [("accepted", 3, 7)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    session = spark.newSession()
    output = tmp_path / "output"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
    timestamp = datetime(2025, 1, 1)
    messages = [
        (update_id, 1, 1, "0", False, timestamp, timestamp) for update_id in (1, 2)
    ]

    def wait_for_batch(batch_id):
        commit_file = output / f"live/checkpoints/stock_activity/commits/{batch_id}"
        deadline = time.monotonic() + 120
        while (
            not (commit_file.exists() or future.done()) and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    add_file(tmp_path, "stock_updates", messages[:1])
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(interval="200 milliseconds")
        future = pool.submit(
            jobs.stream_stock_activity, session, str(tmp_path), output, trigger
        )
        wait_for_batch(0)
        add_file(tmp_path, "stock_updates", messages)
        wait_for_batch(1)
        for query in session.streams.active:
            query.stop()
    assert future.result().collect() == [(1, timestamp.date(), 2, 0, 2, 0)]


def test_deleted_key_stays_deleted_after_snapshot(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, units int", ["key"], present="units > 0"
    )
    batches = [[(1, 5), (2, 5)], [(1, 0)], *([(2, units)] for units in range(1, 17))]
    for batch_id, rows in enumerate(batches):
        table.replace(create_small_df(spark, rows, "key int, units int"), batch_id)
    assert list(tmp_path.glob("*snapshot*"))
    assert table.read().collect() == [(2, 16)]
