"""Run Arrow kernels on size-bounded slices in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfgate.storage import Location
from shelfgate.workspace import new_scratch_folder

Kernel = Callable[[pa.Array], pa.Array]

# A kernel's working memory is a small multiple of this size, or of a single value if it is larger.
_SLICE_SIZE = 2 * 1024 * 1024
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipping_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def kernel_column(
    spark: SparkSession, kernel: Kernel, values: Column, result_type: str
) -> Column:
    """Apply an Arrow array-to-array function to a column of non-null strings or lists.

    Spark's default 64 MB batches would be held in memory several times over during transfer to and
    from the kernel, so the session's batch size is set to the slice size unless already configured.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _SLICE_SIZE)

    def apply(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(batch[start:stop]) for start, stop in iter_slices(batch)]
        )
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(apply, result_type)(values)


def iter_slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return bounds for slices of about `_SLICE_SIZE` bytes or list items, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = sizes_to_offsets(length_fn(values))[:-1] // _SLICE_SIZE
    return pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ship_package(spark: SparkSession) -> None:
    """Distribute shelfgate to the Python workers so it need not be installed on the executors.

    If the package was imported from an archive, spark-submit has already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
            for file in package_dir.rglob("*.py"):
                zip_file.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        location = Location(spark, f"{new_scratch_folder(spark)}-shelfgate.zip")
        location.write_bytes(buffer.getvalue())
        sc.addPyFile(location.uri())
        _shipped_contexts.add(sc)
