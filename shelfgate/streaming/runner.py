"""Run checkpointed streaming queries and write the changes from each micro-batch.

Spark replays an interrupted micro-batch with the same batch ID. Writes to these tables are
idempotent per batch ID, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from shelfgate.operators.frames import latest_per_key
from shelfgate.sources.batch_tables import MergedTable
from shelfgate.workspace import resolve_output_folder


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an `interval`, such as `1 minute`, a stream stops once caught up.

    A backlog is processed in micro-batches of up to `max_files` files.
    """

    interval: str | None = None
    max_files: int = 10_000

    @property
    def source_options(self) -> dict[str, str]:
        # By default Spark ignores files a week older than the newest; late files must still be read.
        return {"maxFilesPerTrigger": str(self.max_files), "maxFileAge": "36500d"}


CATCH_UP = TriggerConfig()


def get_streaming_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the subfolder for streaming output, which is kept separate from batch output."""
    return f"{resolve_output_folder(spark, output_dir)}/live"


def run_streams(
    writers: dict[str, DataStreamWriter], folder: str, pace: TriggerConfig
) -> None:
    """Run streams until all finish or one fails, checkpointing each by name under `folder`."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{folder}/checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def foreach_changed_batch(
    stream_df: DataFrame,
    is_committed: Callable[[str], bool],
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's updated aggregate rows to `write_batch`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(str(batch_id)):
            # A replayed batch is not rewritten, but it must still run for Spark to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        write_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


class UpsertTable:
    """A persistent table into which each micro-batch upserts rows by key.

    A row that does not satisfy the `present` predicate is a tombstone and deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        present: str = "true",
    ):
        def merge_versions(versions_df: DataFrame) -> DataFrame:
            return latest_per_key(versions_df, keys, ["batch_no"]).where(present)

        self._present = present
        self._table = MergedTable(
            spark, path, f"{ddl}, batch_no bigint", merge_versions
        )

    def has(self, batch_id: str) -> bool:
        return self._table.has(batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the rows as written."""
        versioned_df = df.withColumn("batch_no", lit(batch_id))
        return self._table.merge(versioned_df, str(batch_id), folded=True).drop(
            "batch_no"
        )

    def read(self) -> DataFrame:
        return self._table.read().where(self._present).drop("batch_no")
