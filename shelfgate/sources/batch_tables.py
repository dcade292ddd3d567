"""Parquet tables with exactly-once commits of named batches, for feeds and streams.

Each batch is a folder that becomes visible once its commit marker exists. Nothing is renamed,
overwritten or deleted, so an interrupted write leaves the previous version readable, even on
object stores. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfgate.operators.joins import join_dimension
from shelfgate.session import create_small_df
from shelfgate.sources.key_ranges import SMALL_PAGE_OPTIONS, build_key_range_filter
from shelfgate.storage import Location, generate_unique_name

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT_PREFIX = "snapshot_"


class BatchTable:
    """An append-only table of batches, optimized for lookups on `key` if one is given."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, key: str | None = None
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._schema = StructType.fromDDL(ddl)
        markers = Location(spark, f"{path}/batch=*/{_COMMIT_MARKER}").matches()
        folders = (marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers)
        self._folders = {folder.rpartition(".")[2]: folder for folder in folders}

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return list(self._folders)

    def add(self, df: DataFrame, batch: str) -> None:
        """Commit `df` under a batch name; if that name is already committed, do nothing."""
        if not re.fullmatch(r"[\w-]+", batch, re.ASCII):
            raise ValueError(
                f"a batch name may hold letters, digits, - and _ only: {batch!r}"
            )
        if batch in self._folders:
            return
        folder = f"{self._path}/batch={len(self._folders):09}.{generate_unique_name()}.{batch}"
        typed_columns = (col(field.name).cast(field.dataType) for field in self._schema)
        df = df.select(*typed_columns)
        if self._key:
            df.sortWithinPartitions(self._key).write.options(
                **SMALL_PAGE_OPTIONS
            ).parquet(folder)
        else:
            df.write.parquet(folder)
        Location(self._spark, f"{folder}/{_COMMIT_MARKER}").write_text("")
        self._folders[batch] = folder

    def read(self) -> DataFrame:
        return self.read_batches(*self._folders)

    def read_batches(self, *batches: str) -> DataFrame:
        if not batches:
            return create_small_df(self._spark, [], self._schema.toDDL())
        folders = (self._folders[batch] for batch in batches)
        return self._spark.read.schema(self._schema).parquet(*folders)


class MergedTable:
    """A merge-on-read table that combines batches with `merge_fn`, such as latest or sum per key.

    A merge writes only its own batch, so its cost is independent of table size. Every `max_batches`
    merges the table is compacted into a snapshot, which bounds read amplification. With a `key`,
    `touched_by` scans little more than the rows it returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_batches: int = 16,
        key: str | None = None,
    ):
        self._stored = BatchTable(spark, path, ddl, key)
        self._key = key
        self._fold = merge_fn
        self._max_batches = max_batches

    def has(self, batch: str) -> bool:
        return batch in self._stored.batches

    def merge(self, df: DataFrame, batch: str, *, folded: bool = False) -> DataFrame:
        """Merge a batch idempotently and read it back. Set `folded` if `df` has one row per key."""
        if batch.startswith(_SNAPSHOT_PREFIX):
            raise ValueError(
                f"batch names starting with {_SNAPSHOT_PREFIX!r} are reserved"
            )
        self._stored.add(df if folded else self._fold(df), batch)
        if len(self._live_batches()) > self._max_batches:
            self._stored.add(
                self.read(), f"{_SNAPSHOT_PREFIX}{len(self._stored.batches)}"
            )
        return self._stored.read_batches(batch)

    def read(self) -> DataFrame:
        live_batches = self._live_batches()
        df = self._stored.read_batches(*live_batches)
        return self._fold(df) if len(live_batches) > 1 else df

    def touched_by(self, batch: str) -> DataFrame:
        """Return the current rows for the keys in `batch`, merging only those keys."""
        live_batches = self._live_batches()
        if live_batches == [batch]:
            return self.read()
        keys_df = self._stored.read_batches(batch).select(self._key).distinct()
        candidates_df = self._stored.read_batches(*live_batches).where(
            build_key_range_filter(keys_df, self._key)
        )
        return self._fold(
            join_dimension(candidates_df, keys_df, self._key, "left_semi")
        )

    def _live_batches(self) -> list[str]:
        batches = self._stored.batches
        snapshot_indexes = [
            index
            for index, batch in enumerate(batches)
            if batch.startswith(_SNAPSHOT_PREFIX)
        ]
        return batches[max(snapshot_indexes, default=0) :]
