"""Tests for WARC round trips and for reading handcrafted archives that mimic third-party tools.

All pages are synthetic, and the corrupt archives are corrupted on purpose.
"""

import gzip
import hashlib
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from shelfgate.llm import warc_format
from shelfgate.llm.queries import ARCHIVED_PAGES_SQL, warc_round_trip
from shelfgate.llm.warc import PAGE_HEADERS, build_page_records, read_warc, write_warc
from shelfgate.llm.warc_source import WarcSource
from shelfgate.session import create_small_df
from tests.comparison import assert_same_rows, to_multiset
from tests.llm import corpora

PAGES_DDL = "page_id bigint, url string, html string"
INNER_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
SHARED = "é" * 50
NOISE = random.Random(0).randbytes(2_000_000).hex()
ROWS = [
    (5, "http://a.example/5", SHARED),
    (3, "http://a.example/3", SHARED),
    (3, "http://a.example/3", SHARED),
    (None, "http://a.example/none", SHARED),
    (6, None, "x" * 99),
    (7, "http://b.example/\r\nWARC-Type: revisit", "x" * 99),
    (8, "http://b.example/" + "long" * 2_000, None),
    (9, "", INNER_RECORD),
    (10, "http://ü.example/", NOISE),
    (None, None, "y" * 100),
]
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  twice\r\ncontent-length: 2\r\n\r\nhi",
    b"WARC/1.0\r\nWARC-Type: response\r\nX-Note: a\r\nX-Note: b\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 67\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n3\r\ncde\r\n0\r\n\r\n",
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "my archives"
    pages_df = corpora.with_clashing_columns(
        create_small_df(spark, ROWS, PAGES_DDL), "payload", "digest"
    )
    write_warc(build_page_records(pages_df).coalesce(2), str(archive_dir))
    return archive_dir


def read_source_partitions(path, filters=(), **options):
    """Call the data source API as Spark would and return the rows of each partition."""
    source = WarcSource({"path": str(path), **options})
    reader = source.reader(StructType.fromDDL(source.schema()))
    assert not reader.pushFilters(list(filters))
    partition_batches = (reader.read(partition) for partition in reader.partitions())
    return [
        [row for batch in batches for row in batch.to_pylist()]
        for batches in partition_batches
    ]


def test_round_trip_deduplicates_payloads(either_spark, tmp_path):
    create_small_df(either_spark, ROWS, PAGES_DDL).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        dedup_fields = (
            ("revisit", 3) if html == SHARED and page_id != 3 else ("response", None)
        )
        expected[
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields)
        ] += 1
    assert to_multiset(warc_round_trip(either_spark, str(tmp_path))) == expected


def test_round_trip_matches_reference_sql_with_skewed_payloads(
    spark_at_scale, tmp_path
):
    rows = [
        (key, f"http://a.example/{key}", SHARED * (key % 3 and key % 50))
        for key in range(999)
    ]
    rows += [(key, None, SHARED) for key in range(-2_000, 0)]
    create_small_df(spark_at_scale, rows + ROWS, PAGES_DDL).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(warc_round_trip(spark_at_scale, str(tmp_path)).toArrow(), expected)


def test_empty_table_round_trips_to_no_records(spark, tmp_path):
    write_warc(
        build_page_records(create_small_df(spark, [], PAGES_DDL)), f"{tmp_path}/crawl"
    )
    assert read_warc(spark, f"{tmp_path}/crawl").collect() == []


def test_write_warc_works_from_worker_thread(spark, tmp_path):
    records_df = build_page_records(create_small_df(spark, ROWS[:1], PAGES_DDL))
    with ThreadPoolExecutor() as pool:
        pool.submit(write_warc, records_df, f"{tmp_path}/crawl").result()
    assert len(read_source_partitions(tmp_path / "crawl")[0]) == 1


def test_archives_are_standard_gzip_and_revisits_reference_original_response(archives):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archives.glob("*.warc.gz")
    )
    assert (
        content.count(SHARED.encode()) == 2 and b"%0D%0AWARC-Type: revisit" in content
    )
    (rows,) = read_source_partitions(archives, headers="Page-Id")
    (original_id,) = {row["record_id"] for row in rows if row["page_id"] == "3"}
    revisits = (row for row in rows if row["record_type"] == "revisit")
    assert [(row["refers_to"], row["payload"]) for row in revisits] == [
        (original_id, b"")
    ] * 2


def test_split_read_does_not_drop_or_duplicate_records(archives):
    (unsplit_rows,) = read_source_partitions(archives)
    partitions = read_source_partitions(archives, split_bytes="700")
    assert sum(map(bool, partitions)) > 4
    assert [row for partition in partitions for row in partition] == unsplit_rows


def test_predicate_pushdown_matches_spark_filter_semantics(spark, archives):
    predicate = (
        "record_type IN ('response', 'request') AND NOT page_id = '3' AND content_length < 1000 "
        "AND target_uri LIKE 'http://b%' AND refers_to IS NULL AND length(target_uri) < 99"
    )
    filtered_df = read_warc(spark, str(archives), predicate, PAGE_HEADERS)
    scan = (
        filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head().scan()
    )
    assert "EqualTo(page_id" in scan.getMetaData().toString()
    unfiltered_df = read_warc(spark, str(archives), headers=PAGE_HEADERS).select(
        "page_id"
    )
    assert list(to_multiset(filtered_df.select("page_id"))) == [("7",)]
    # Predicates must not leak between scans of the same DataFrame.
    union_df = unfiltered_df.where("page_id = '5'").union(
        unfiltered_df.where("page_id = '6'")
    )
    assert sorted(to_multiset(union_df)) == [("5",), ("6",)]


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    def make_gzip_member(record_type):
        record = warc_format.serialize_record(
            [("WARC-Type", record_type)], NOISE.encode()
        )
        return warc_format.compress_gzip_member(record, level=1)

    corrupt = make_gzip_member("request")[:-9_000] + b"\xff" * 9_000
    valid = make_gzip_member("response")
    (tmp_path / "a.warc.gz").write_bytes(corrupt + valid)
    offsets = (0, len(corrupt), len(corrupt + valid))
    (tmp_path / "a.warc.gz.offsets").write_bytes(
        b"".join(n.to_bytes(8, "little") for n in offsets)
    )
    ((response,),) = read_source_partitions(
        tmp_path, [datasource.EqualTo(("record_type",), "response")]
    )
    assert response["payload"] == NOISE.encode()
    assert len(read_source_partitions(tmp_path, payloads="false")[0]) == 2
    with pytest.raises(ValueError, match="damaged archive"):
        read_source_partitions(tmp_path)


@pytest.mark.parametrize("packing", ["plain", "one member", "a member each"])
def test_reads_third_party_archives_and_detects_truncation(spark, tmp_path, packing):
    records = [record + b"\r\n\r\n" for record in THIRD_PARTY_RECORDS]
    members = {"one member": [b"".join(records)], "a member each": records}.get(packing)
    file = tmp_path / ("crawl.warc.gz" if members else "crawl.warc")
    file.write_bytes(b"".join(map(gzip.compress, members) if members else records))
    (tmp_path / "_failed-attempt.warc.gz").write_bytes(b"never committed")
    (rows,) = read_source_partitions(tmp_path, headers="X-Note", split_bytes="10")
    actual = [(row["record_type"], row["x_note"], row["payload"]) for row in rows]
    assert actual == [
        ("warcinfo", "folded twice", b"hi"),
        ("response", "a, b", b"abcde"),
    ]

    file.write_bytes(file.read_bytes()[:-30])
    with pytest.raises(ValueError, match="damaged archive"):
        read_source_partitions(file, payloads="false")
