"""Command-line interface that runs a job and reports failed checks to schedulers by exit code."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfgate import jobs
from shelfgate.session import build_session
from shelfgate.streaming.runner import CATCH_UP, TriggerConfig
from shelfgate.workspace import materialize, publish_table

EXIT_CHECKS_FAILED = 3

# Maps the columns that identify each pass/fail result type to a predicate matching its failed rows.
_FAILURE_CONDITIONS = {
    ("table_passed",): "NOT table_passed",
    ("published",): "NOT published",
    ("task", "status", "row_count"): "status IN ('failed', 'upstream_failed')",
    ("report", "status"): "status = 'blocked'",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job; return `EXIT_CHECKS_FAILED` if it completes but a table or report fails checks."""
    options = vars(_build_parser().parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    result_path = options.pop("result")
    rows_to_show = options.pop("show")
    spark = build_session(options.pop("local"))
    if "max_files" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("max_files")
        )

    result = job(spark, **options)
    failure_condition = _get_failure_condition(result)
    if result_path:
        result = publish_table(result, result_path)
    elif "table_passed" in result.columns:
        # The small result is both shown and checked, so materialize it to avoid a second table scan.
        result = materialize(result)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
    return (
        EXIT_CHECKS_FAILED
        if failure_condition
        and not _filter_last_attempt(result).where(failure_condition).isEmpty()
        else 0
    )


def _get_failure_condition(result: DataFrame) -> str | None:
    matches = (
        condition
        for columns, condition in _FAILURE_CONDITIONS.items()
        if set(columns) <= set(result.columns)
    )
    return next(matches, None)


def _filter_last_attempt(result: DataFrame) -> DataFrame:
    if "attempt" not in result.columns:
        return result
    return result.where(
        result["attempt"] == result.selectExpr("max(attempt)").first()[0]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfgate", description="Quality-gated retail reporting."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", dest="source", required=True, help="folder of the tables"
        )
        subparser.add_argument(
            "--result", help="store the returned rows here as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run without a cluster"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each job parameter after `spark` and `source`."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "output_dir":
            subparser.add_argument(
                "--output", dest=name, required=True, help="folder to write into"
            )
        elif isinstance(default, TriggerConfig):
            subparser.add_argument(
                "--interval", help="keep running, at a pace such as '1 minute'"
            )
            subparser.add_argument("--max-files", type=int, default=CATCH_UP.max_files)
        elif isinstance(default, bool):
            subparser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            subparser.add_argument(flag, nargs="+", default=default)
        elif isinstance(default, (int, date)):
            parse = date.fromisoformat if isinstance(default, date) else int
            subparser.add_argument(
                flag, type=parse, default=default, help=f"default: {default}"
            )
        else:
            subparser.add_argument(flag, required=default is parameter.empty)
