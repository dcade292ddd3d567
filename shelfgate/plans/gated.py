"""Pipelines that validate the exports and publish only the reports whose inputs passed.

No row is dropped or repaired. An invalid, missing or unreadable table blocks only its downstream
tasks, and a blocked report keeps its existing files. Each task's outcome and reason are logged under
the run id. A rerun executes every task again; a resumed run skips the tasks that already succeeded.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfgate.operators.frames import union_all
from shelfgate.plans.run_log import (
    FAILED,
    KEPT,
    SUCCESS,
    UPSTREAM_FAILED,
    TaskOutcome,
    RunLog,
)
from shelfgate.quality.validation import verdict, validate_and_aggregate_sales
from shelfgate.reports import definitions
from shelfgate.reports.definitions import REPORTS, Report
from shelfgate.reports.publishing import publish_report
from shelfgate.schema import EXPORTS, ORDER_ITEMS, Table
from shelfgate.session import run_concurrently, create_small_df
from shelfgate.sources.retail import RetailData, Source
from shelfgate.storage import generate_unique_name
from shelfgate.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_SHARED_MEASURES = "total_quantity bigint, total_sales double, avg_discount double, store_coverage bigint"


class GatedRun:
    """One attempt at validating the nine exports and publishing the given reports."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str | None = None,
        run_id: str | None = None,
    ):
        self._data = RetailData(spark, source)
        self._folder = resolve_output_folder(spark, output_dir)
        self._sold: DataFrame | None = None
        self.log = RunLog(spark, self._folder, run_id or generate_unique_name())
        self.published: dict[Report, DataFrame] = {}

    def run(
        self, reports: Sequence[Report] = REPORTS, resume: bool = False
    ) -> GatedRun:
        """Run the tasks in topological order, so that a blocked table is never scanned."""
        tasks = {task.name: task for task in (*EXPORTS, *reports)}
        sorter = TopologicalSorter({name: task.needs for name, task in tasks.items()})
        sorter.prepare()
        completed = self.log.finished if resume else {}
        while ready := sorter.get_ready():
            batch = (partial(self._outcome, tasks[name], completed) for name in ready)
            self.log.record(run_concurrently(self._data.spark, batch), resume)
            sorter.done(*ready)
        return self

    def _outcome(
        self, task: Table | Report, completed: Mapping[str, TaskOutcome]
    ) -> TaskOutcome:
        if task.name in completed:
            return replace(completed[task.name], status=KEPT)
        if failed_upstream := [
            name for name in task.needs if not self.log.current[name].done
        ]:
            return TaskOutcome(
                task.name, UPSTREAM_FAILED, reason=f"needs {', '.join(failed_upstream)}"
            )
        try:
            return TaskOutcome(task.name, SUCCESS, row_count=self._perform(task))
        except Exception as error:
            # Catch any failure, from a rule violation to a corrupt file, so other tasks continue.
            reason = f"{type(error).__name__}: {error}"
            log.warning("task %s failed: %s", task.name, reason)
            return TaskOutcome(task.name, FAILED, reason=reason)

    def _perform(self, task: Table | Report) -> int:
        if isinstance(task, Report):
            self.published[task] = publish_report(
                task, self._data, self._folder, self._sold
            )
            return self.published[task].count()
        if task is ORDER_ITEMS:
            result, self._sold = validate_and_aggregate_sales(self._data)
        else:
            result = verdict(self._data, task)
        result.raise_if_failed()
        return result.row_count


def validate_all_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate the nine exports, publish reports with valid inputs, and return each task's status.

    A task is a table or a report. It ends as success, failed or upstream_failed, and has a
    row_count if it succeeded. Pass a `run_id` to be able to resume the run later; reusing an
    existing one here revalidates every table.
    """
    run = GatedRun(spark, source, output_dir, run_id).run()
    return _build_status_df(spark, list(run.log.current.values())).drop("attempt")


def resume_run(
    spark: SparkSession, source: Source, output_dir: str, run_id: str
) -> DataFrame:
    """Resume a run on corrected inputs, and return each task's status for every attempt.

    Tasks that already succeeded are skipped with status `kept`, and their reports are unchanged.
    """
    run = GatedRun(spark, source, output_dir, run_id)
    if not run.log.outcomes:
        raise FileNotFoundError(f"no run {run_id} in {output_dir}")
    return _build_status_df(spark, run.run(resume=True).log.outcomes)


def weekly_category_analysis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate the exports and publish the category sales and stock reports whose inputs passed.

    Returns the rows of each published report, and one row with status `blocked` per unpublished one.
    """
    reports = {
        "sales": definitions.CATEGORY_SALES,
        "stocks": definitions.CATEGORY_STOCKS,
    }
    columns_ddl = f"category_name string, {_SHARED_MEASURES}, unique_products bigint"
    return _read_published_reports(spark, source, output_dir, reports, columns_ddl)


def daily_product_analysis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate the exports and publish the product sales and stock reports whose inputs passed.

    Returns the rows of each published report, and one row with status `blocked` per unpublished one.
    """
    reports = {"sales": definitions.PRODUCT_SALES, "stocks": definitions.PRODUCT_STOCKS}
    columns_ddl = f"product_id bigint, product_name string, {_SHARED_MEASURES}, avg_stock_per_store double"
    return _read_published_reports(spark, source, output_dir, reports, columns_ddl)


def _build_status_df(spark: SparkSession, outcomes: Sequence[TaskOutcome]) -> DataFrame:
    rows = (
        (outcome.attempt, outcome.task, outcome.status, outcome.row_count)
        for outcome in outcomes
    )
    return create_small_df(
        spark, rows, "attempt int, task string, status string, row_count bigint"
    )


def _read_published_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    reports: Mapping[str, Report],
    columns_ddl: str,
) -> DataFrame:
    published = (
        GatedRun(spark, source, output_dir).run(list(reports.values())).published
    )
    dfs = [create_small_df(spark, [], f"report string, status string, {columns_ddl}")]
    for label, report in reports.items():
        if report in published:
            metadata_cols = {"report": lit(label), "status": lit("published")}
            dfs.append(published[report].withColumns(metadata_cols))
        else:
            dfs.append(
                create_small_df(
                    spark, [(label, "blocked")], "report string, status string"
                )
            )
    return union_all(dfs)
