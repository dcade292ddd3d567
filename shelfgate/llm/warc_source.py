"""PySpark data source for the `warc` format. Use it through `shelfgate.llm.warc`.

Each record is written as a separate gzip member, and each archive has a sidecar index of member
offsets. The index makes large archives splittable across tasks and lets filtered-out records be
skipped after decompressing only their headers. An unindexed archive, gzipped or plain, is read by a
single task: a payload may itself contain WARC records, so scanning for boundaries is unreliable.
"""

from __future__ import annotations

import gzip
import io
import operator
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgate.llm import warc_format

# Standard headers exposed as dedicated columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_OFFSETS_SUFFIX = ".offsets"
_BATCH_BYTES = 4 * 1024 * 1024
_BUFFER_BYTES = 1024 * 1024
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

# A predicate on a record's header columns, using SQL three-valued logic (None for null).
_RowPredicate = Callable[[Mapping], bool | None]


class WarcSource(ds.DataSource):
    """WARC data source. Read with `headers`, `payloads` and `split_bytes`; write with `level`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [f"`{name}` string" for name in _get_header_columns(self.options)]
        columns += [
            "content_length bigint",
            "archive string",
            "headers map<string, string>",
        ]
        if self.options.get("payloads", "true").lower() == "true":
            columns += ["http_head string", "payload binary"]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only appended to; write_warc replaces a folder safely"
            )
        return WarcWriter(self.options)


class WarcPartition(NamedTuple):
    """An input split covering the records that start within a byte range of an archive."""

    archive: str
    start: int
    stop: int
    indexed: bool


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._uri = options["path"]
        self._split_bytes = int(options.get("split_bytes", 128 * 1024 * 1024))
        self._columns = {
            name: header.lower()
            for name, header in _get_header_columns(options).items()
        }
        self._schema = to_arrow_schema(schema)
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down the filters that can be evaluated from headers and return the rest to Spark."""
        self._filters = [condition for condition in filters if self._test(condition)]
        return [condition for condition in filters if not self._test(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Split large archives and bin-pack small ones into partitions of about `split_bytes`."""
        bins, remaining_bytes = [[]], self._split_bytes
        for split in self._spans():
            if bins[-1] and split.stop - split.start > remaining_bytes:
                bins.append([])
                remaining_bytes = self._split_bytes
            bins[-1].append(split)
            remaining_bytes -= split.stop - split.start
        return [ds.InputPartition(splits) for splits in bins]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1_024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _spans(self) -> Iterator[WarcPartition]:
        filesystem, root = _resolve_filesystem(self._uri)
        if filesystem.get_file_info(root).is_file:
            file_infos = filesystem.get_file_info([root, root + _OFFSETS_SUFFIX])
        else:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        file_sizes = {info.path: info.size for info in file_infos if info.is_file}
        for path, size in sorted(file_sizes.items()):
            hidden = any(
                marker in path.removeprefix(root.rstrip("/")) for marker in ("/_", "/.")
            )
            if (
                size
                and not hidden
                and (path == root or path.endswith((".warc", ".warc.gz")))
            ):
                indexed = path + _OFFSETS_SUFFIX in file_sizes
                bounds = [*range(0, size, self._split_bytes if indexed else size), size]
                yield from (
                    WarcPartition(path, start, stop, indexed)
                    for start, stop in pairwise(bounds)
                )

    def _rows(self, split: WarcPartition) -> Iterator[dict]:
        predicates = list(map(self._test, self._filters))
        read_payloads = "payload" in self._schema.names
        try:
            for headers, read_block in _read_records(
                _resolve_filesystem(self._uri)[0], split
            ):
                row = {
                    name: headers.get(header) for name, header in self._columns.items()
                }
                row |= {
                    "content_length": int(headers["content-length"]),
                    "archive": split.archive,
                }
                if all(predicate(row) for predicate in predicates):
                    row["headers"] = headers
                    if read_payloads and (row["content_type"] or "").startswith(
                        "application/http"
                    ):
                        row["http_head"], row["payload"] = warc_format.split_http(
                            read_block()
                        )
                    elif read_payloads:
                        row["payload"] = read_block()
                    yield row
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"damaged archive {split.archive}: {error}") from error

    def _test(self, condition: ds.Filter) -> _RowPredicate | None:
        if isinstance(condition, ds.Not):
            inner = self._test(condition.child)
            return inner and (
                lambda row: None if (result := inner(row)) is None else not result
            )
        name, *nested = condition.attribute
        if nested or name not in (*self._columns, "content_length", "archive"):
            return None
        if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
            return lambda row: (row[name] is None) == isinstance(condition, ds.IsNull)
        if isinstance(condition, ds.EqualNullSafe):
            return lambda row: row[name] == condition.value
        if compare := _COMPARISONS.get(type(condition)):
            return lambda row: (
                None if row[name] is None else compare(row[name], condition.value)
            )
        return None


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    name: str | None


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden files and renames them on commit, exposing only committed task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._level = int(options.get("level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        records = (
            _serialize_row(row) for batch in iterator for row in _iter_row_dicts(batch)
        )
        if (first_record := next(records, None)) is None:
            return _WarcCommitMessage(None)
        filesystem, output_dir = _resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        name = f"part-{uuid4()}.warc.gz"
        offsets = array("q", [0])
        with filesystem.open_output_stream(
            f"{output_dir}/_{name}", None, _BUFFER_BYTES
        ) as archive:
            for record in chain([first_record], records):
                member = warc_format.compress_gzip_member(record, self._level)
                offsets.append(offsets[-1] + archive.write(member))
        with filesystem.open_output_stream(
            f"{output_dir}/_{name}{_OFFSETS_SUFFIX}"
        ) as index:
            index.write(np.array(offsets, "<i8").tobytes())
        return _WarcCommitMessage(name)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        for name in (message.name for message in messages if message.name):
            for suffix in (_OFFSETS_SUFFIX, ""):
                filesystem.move(
                    f"{output_dir}/_{name}{suffix}", f"{output_dir}/{name}{suffix}"
                )


def _read_records(
    filesystem: fs.FileSystem, split: WarcPartition
) -> Iterator[warc_format.Record]:
    with io.BufferedReader(
        filesystem.open_input_file(split.archive), _BUFFER_BYTES
    ) as file:
        if not split.indexed:
            is_gzipped = file.peek(2).startswith(b"\x1f\x8b")
            stream = gzip.GzipFile("", "rb", fileobj=file) if is_gzipped else file
            yield from warc_format.stream_records(stream)
            return
        with filesystem.open_input_stream(split.archive + _OFFSETS_SUFFIX) as index:
            offsets = np.frombuffer(index.read(), "<i8")
        if not len(offsets) or offsets[-1] != file.raw.size():
            raise ValueError("its size is not what its list of offsets says")
        start_idx, stop_idx = np.searchsorted(offsets, [split.start, split.stop])
        file.seek(offsets[start_idx])
        for size in np.diff(offsets[start_idx : stop_idx + 1]).tolist():
            yield warc_format.read_gzip_member(file.read(size))


def _iter_row_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _serialize_row(row: dict) -> bytes:
    standard_headers = {
        header: row[name] for name, header in HEADER_COLUMNS.items() if name in row
    }
    reserved = {"content-length", *map(str.lower, standard_headers)}
    extra_headers = (
        header
        for header in row.get("headers") or ()
        if header[0].lower() not in reserved
    )
    block = warc_format.join_http(row.get("http_head"), row.get("payload"))
    return warc_format.serialize_record(
        chain(standard_headers.items(), extra_headers), block
    )


def _get_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = filter(None, options.get("headers", "").split(","))
    return HEADER_COLUMNS | {
        header.lower().replace("-", "_"): header for header in extra_headers
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI (file, hdfs, s3a or gs) to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
