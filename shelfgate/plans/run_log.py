"""A persistent log of task outcomes that lets another process resume a run."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from shelfgate.storage import Location, replacing, generate_unique_name

SUCCESS = "success"
KEPT = "kept"
FAILED = "failed"
UPSTREAM_FAILED = "upstream_failed"


@dataclass(frozen=True)
class TaskOutcome:
    """The result of a task. Status `kept` means that it succeeded in an earlier attempt."""

    task: str
    status: str
    row_count: int | None = None
    reason: str | None = None
    attempt: int | None = None
    resumed: bool = False

    @property
    def done(self) -> bool:
        return self.status in (SUCCESS, KEPT)


class RunLog:
    """A run's task outcomes, stored as JSON Lines under `runs/<run_id>` in its output folder."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str):
        self._spark = spark
        self._path = f"{folder}/runs/{run_id}"
        self.outcomes = [
            TaskOutcome(**json.loads(line))
            for file in Location(spark, f"{self._path}/*.json").matches()
            for line in Location(spark, file).read_text().splitlines()
        ]
        self.attempt = 1 + max(
            (outcome.attempt for outcome in self.outcomes), default=0
        )

    @property
    def current(self) -> dict[str, TaskOutcome]:
        """The outcomes recorded so far in this attempt, keyed by task name."""
        return {
            outcome.task: outcome
            for outcome in self.outcomes
            if outcome.attempt == self.attempt
        }

    @property
    def finished(self) -> dict[str, TaskOutcome]:
        """The successful outcomes from the latest non-resumed attempt onward, keyed by task name."""
        start = max(
            (outcome.attempt for outcome in self.outcomes if not outcome.resumed),
            default=0,
        )
        return {
            outcome.task: outcome
            for outcome in self.outcomes
            if outcome.attempt >= start and outcome.done
        }

    def record(self, outcomes: Iterable[TaskOutcome], resumed: bool) -> None:
        """Atomically write outcomes of this attempt to a new log file."""
        entries = [
            replace(outcome, attempt=self.attempt, resumed=resumed)
            for outcome in outcomes
        ]
        json_lines = "".join(f"{json.dumps(asdict(outcome))}\n" for outcome in entries)
        with replacing(
            self._spark, f"{self._path}/{generate_unique_name()}.json"
        ) as staging_path:
            Location(self._spark, staging_path).write_text(json_lines)
        self.outcomes += entries
