"""Helpers for creating a Spark session and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_partition_size_lock = RLock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on the spark-submit master, or in local mode if `local_cores` is set.

    These settings do not affect job results, so jobs can run on any session.
    """
    config = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs that process nine tables at once generate more classes than the default cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Avoids a sort when writing to a few output partitions, such as one per outcome.
        "spark.sql.maxConcurrentOutputFileWriters": "8",
        # Streaming queries never drop late data, so their state must be able to outgrow the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    }
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Lets the row groups of a small file be read by several cores.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.showConsoleProgress": "false",
        }
    config |= settings or {}
    return SparkSession.builder.appName("shelfgate").config(map=config).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so small jobs can use cores left idle by large ones.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as task statuses, without using a Python worker."""
    schema = StructType.fromDDL(ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def half_sized_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve the advisory partition size used by adaptive query execution.

    A lock serializes threads so that each restores the session's original setting.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _partition_size_lock:
        original_size = spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY, None)
        spark.conf.set(
            _ADVISORY_PARTITION_SIZE_KEY,
            parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)) // 2,
        )
        try:
            yield
        finally:
            if original_size is None:
                spark.conf.unset(_ADVISORY_PARTITION_SIZE_KEY)
            else:
                spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, original_size)
