"""Tests for the command-line interface and its exit codes."""

import pytest

from shelfgate import cli, jobs
from tests.sample_tables import make_valid_tables, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *options, **table_overrides):
        input_dir = write_tables(
            tmp_path / "exports", make_valid_tables() | table_overrides
        )
        return cli.main([job, "--input", input_dir, *map(str, options)])

    return run_job


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_exit_code_reflects_validation_result(run, tmp_path, capsys):
    assert run("validate_stocks") == 0
    assert "not_empty" in capsys.readouterr().out
    assert run("validate_stocks", stocks=[(1, 1, "-1")]) == cli.EXIT_CHECKS_FAILED
    assert (
        run("clean_stocks", "--output", tmp_path, stocks=[(1, 1, "-1")])
        == cli.EXIT_CHECKS_FAILED
    )
    assert (
        run("weekly_category_analysis", "--output", tmp_path, brands=[])
        == cli.EXIT_CHECKS_FAILED
    )


def test_resumed_run_exit_code_reflects_latest_attempt(run, tmp_path):
    options = "--output", tmp_path, "--run-id", "monday"
    assert run("validate_all_tables", *options, brands=[]) == cli.EXIT_CHECKS_FAILED
    assert run("resume_run", *options) == 0
    assert run("validate_all_tables", *options, brands=[]) == cli.EXIT_CHECKS_FAILED


def test_passes_options_to_job_and_writes_result(run, spark, tmp_path):
    result_path = tmp_path / "cover"
    options = "--stock-date", "2024-02-10", "--days", 2, "--result", result_path
    assert run("product_stock_cover", *options) == 0
    sold_df = spark.read.parquet(str(result_path)).where("sold_quantity > 0")
    assert sold_df.select("product_id", "days_of_cover").collect() == [(10, 1.0)]


def test_streaming_job_accepts_max_files_option(run, tmp_path, capsys):
    assert run("stream_order_item_checks", "--output", tmp_path, "--max-files", 1) == 0
    assert "accepted" in capsys.readouterr().out
