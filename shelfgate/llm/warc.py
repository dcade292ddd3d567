"""Read and write WARC archives, and convert pages to records with deduplicated payloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    stack,
    struct,
    to_json,
    when,
)

from shelfgate.functions.names import named
from shelfgate.llm.warc_source import WarcSource
from shelfgate.llm.workers import ship_package
from shelfgate.operators.joins import join_dimension
from shelfgate.storage import Location, replacing
from shelfgate.workspace import materialize

# Extension headers written by `build_page_records`.
PAGE_HEADERS = ("Page-Id", "Payload-Length", "Refers-To-Page-Id")
# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    headers: Sequence[str] = (),
    payloads: bool = True,
) -> DataFrame:
    """Read an archive, or the `.warc` and `.warc.gz` files under a directory, one row per record.

    The schema has the `HEADER_COLUMNS`; one column for each extra header in `headers`, such as
    page_id for `Page-Id`; content_length; archive; a `headers` map of all headers; and, if
    `payloads` is set, http_head and payload. Missing headers are null. A corrupt archive fails the
    read.

    Header predicates in `where` are pushed down and evaluated before a record's block is read. Pass
    them here rather than filtering the result: Spark 4.1 caches the last predicates pushed into a
    loaded Python data source and applies them to its other uses too, so pushdown of later filters
    is deliberately blocked.
    """
    _prepare_session(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    options = {
        "headers": ",".join(headers),
        "payloads": payloads,
        "split_bytes": split_bytes,
    }
    records = (
        spark.read.format("warc").options(**options).load(Location(spark, path).uri())
    )
    filtered = records if where is None else records.where(where)
    return filtered.select(
        stack(lit(1), *map(named, filtered.columns)).alias(*filtered.columns)
    )


def write_warc(records: DataFrame, path: str, level: int = 3) -> None:
    """Overwrite the directory at `path` with gzipped archives of records in the `read_warc` schema.

    Columns that the format does not support are ignored, and null payloads are written as empty.
    """
    spark = records.sparkSession
    _prepare_session(spark)
    with replacing(spark, path) as staging_path:
        writer = records.write.format("warc").option("level", level).mode("append")
        writer.save(Location(spark, staging_path).uri())


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, fetched_at: datetime | None = None
) -> DataFrame:
    """Build one WARC record per page (page_id, url, html) for `write_warc`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    page_id becomes a response, and the rest become revisit records that refer to it and have no
    payload. All rows sharing that ID are responses, and null IDs sort last. Null html is treated as
    empty, and a null url or ID omits the corresponding header. Identical rows get the same record
    ID. The record date is `fetched_at`, defaulting to the current time.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads = pages.select(
        "page_id", col("url").cast("string"), payload.alias("payload")
    )
    hashed = payloads.withColumn("digest", sha2("payload", 256))
    payload_size = octet_length("payload")
    page_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    by_digest = hashed.where(payload_size >= min_revisit_bytes).groupBy("digest")
    canonical_pages = by_digest.agg(
        F.min(page_key).alias("first"), count("*").alias("pages")
    )
    joined = join_dimension(
        hashed, materialize(canonical_pages.where("pages > 1")), "digest", "left"
    )

    canonical = col("first")
    is_revisit = canonical.isNotNull() & ~canonical.page_id.eqNullSafe(col("page_id"))
    page_header_values = (
        col("page_id"),
        payload_size,
        when(is_revisit, canonical.page_id),
    )
    headers = dict(zip(PAGE_HEADERS, page_header_values)) | {
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD),
        "WARC-Refers-To-Target-URI": when(is_revisit, canonical.url),
    }
    header_values = array(*(value.cast("string") for value in headers.values()))
    timestamp = (fetched_at or datetime.now()).astimezone(timezone.utc)
    return joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_key).alias("record_id"),
        lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id(canonical)).alias("refers_to"),
        map_from_arrays(lit(list(headers)), header_values).alias("headers"),
        concat(lit(_HTTP_HEAD), payload_size).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(page_key: Column) -> Column:
    """Derive a name-based UUID from the page so the ID is deterministic across task retries."""
    hex_digest = md5(concat(to_json(page_key), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _prepare_session(spark: SparkSession) -> None:
    # Spark resolves Python data sources via the thread's active session, which a new thread lacks.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register_data_source(spark)


@cache
def _register_data_source(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(WarcSource)
