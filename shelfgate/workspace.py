"""Manage scratch space and outputs in the cluster's shared folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shelfgate.sizes import is_small
from shelfgate.storage import Location, WorkFolder, replacing, generate_unique_name

_scratch_roots: dict[tuple[SparkContext, str], str] = {}
_folders: WeakKeyDictionary[DataFrame, WorkFolder] = WeakKeyDictionary()
_temporary_dfs: ContextVar[list[DataFrame]] = ContextVar("temporary")


def get_shared_folder(spark: SparkSession) -> str:
    """Give the folder named by `spark.checkpoint.dir`; only a local session may do without."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfgate-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path in the shared folder for a trial run."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/shelfgate-trial-{generate_unique_name()}/output"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return one scratch root per application, since streaming creates a session per micro-batch."""
    key = spark.sparkContext, (shared_folder := get_shared_folder(spark))
    if key not in _scratch_roots:
        _scratch_roots[key] = Location(spark, shared_folder).new_temporary_child(
            "shelfgate-scratch"
        )
    return _scratch_roots[key]


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for a scratch folder that lasts for the lifetime of the application."""
    return f"{_get_scratch_root(spark)}/{generate_unique_name()}"


def materialize(
    rows: DataFrame, parted_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared folder.

    Unlike a checkpoint, Parquet gives the planner accurate size statistics and supports column
    pruning, as well as partition pruning on the `parted_by` columns.
    """
    spark = rows.sparkSession
    folder = WorkFolder(spark, _get_scratch_root(spark))
    rows.write.options(**options).parquet(folder.path, partitionBy=list(parted_by))
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folders[materialized_df] = folder
    _temporary_dfs.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`, which must not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, release every DataFrame that this thread materialized inside the block."""
    token = _temporary_dfs.set(materialized_dfs := [])
    try:
        yield
    finally:
        _temporary_dfs.reset(token)
        release_materialized(*materialized_dfs)


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a result reduced from large inputs so that joins can use its actual size."""
    return rows if is_small(rows) else materialize(rows)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return its new contents."""
    with replacing(rows.sparkSession, path) as staging:
        rows.write.parquet(staging)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_partition(partition_path: str, path: str, like: DataFrame) -> None:
    """Replace the table at `path` with one partition folder from a partitioned write.

    Spark creates no folder for an empty partition, so in that case an empty table is written with
    the schema of `like`.
    """
    spark = like.sparkSession
    with replacing(spark, path) as staging:
        if (partition := Location(spark, partition_path)).exists():
            partition.move_to(Location(spark, staging))
        else:
            like.limit(0).write.parquet(staging)
