"""Tests for reading CSV and Parquet tables and for fault-tolerant writes."""

import itertools
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from shelfgate.jobs import customers_csv_round_trip
from shelfgate.schema import (
    BRANDS,
    ORDERS,
    PRODUCTS,
    STAFFS,
    STOCKS,
    MissingColumnsError,
)
from shelfgate.session import create_small_df
from shelfgate.sources.batch_tables import BatchTable, MergedTable
from shelfgate.sources.csv_records import read_file_lines
from shelfgate.sources.retail import RetailData
from shelfgate.storage import Location
from shelfgate.workspace import (
    release_materialized,
    materialize,
    publish_table,
    get_shared_folder,
    temporary_tables,
)
from tests.comparison import to_multiset
from tests.sample_tables import MAX_ID, BOM, read_csv_rows, make_source


def inject_failure(df):
    return df.where(raise_error("stopped").isNull())


def read_csv_table(spark, folder, table, text):
    Path(folder, table.file_name).write_bytes(text.encode())
    return RetailData(spark, str(folder)).raw(table)


@pytest.mark.parametrize("start", ["", BOM, "\n", f"{BOM}\n"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_read_resolves_columns_by_name_and_preserves_values(
    spark, tmp_path, start, ending
):
    lines = [
        '"brand_name",note.text,brand_id,brand_name',
        '" a, ""b"" \\",x,7.0,ignored',
        "",
        '"two\nlines",,8',
        "N/A,,seven",
        "#short",
    ]
    text = start.replace("\n", ending) + ending.join(lines) + ending
    expected = [(7, ' a, "b" \\'), (8, "two\nlines"), (None, None), (None, "#short")]
    assert to_multiset(read_csv_table(spark, tmp_path, BRANDS, text)) == Counter(
        expected
    )


@pytest.mark.parametrize("record", ["2,b,c", "2,b,", '2,"b\n",,'])
def test_csv_read_fails_on_record_with_extra_fields(spark, tmp_path, record):
    df = read_csv_table(
        spark, tmp_path, BRANDS, f"brand_id,brand_name\n1,a\n{record}\n"
    )
    with pytest.raises(Exception, match="malformed record"):
        df.count()


@pytest.fixture(scope="module")
def splitting_spark(spark_at_scale):
    """Return a session that splits even small files into many input partitions."""
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    return session


def test_csv_read_handles_mixed_line_endings_and_skips_only_empty_lines(
    spark, tmp_path
):
    text = 'brand_id,brand_name\n1,a\n   \n2,b\r\n3,NULL\r\n\r\n4,"a\r\n\nb"\r\nbrand_id,brand_name'
    expected = [
        (1, "a"),
        (None, None),
        (2, "b"),
        (3, None),
        (4, "a\r\n\nb"),
        (None, "brand_name"),
    ]
    assert to_multiset(read_csv_table(spark, tmp_path, BRANDS, text)) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "breaks", ["", "\n\n\r"], ids=["single_lines", "quoted_line_breaks"]
)
def test_csv_read_is_independent_of_input_splits(
    spark, splitting_spark, tmp_path, breaks
):
    rng = random.Random(0)
    folder = tmp_path / "brands.csv"
    expected = Counter()
    folder.mkdir()
    for file_name in ("east.csv", "west.csv"):
        text = f"{BOM}brand_id,brand_name\r\n"
        for brand_id in range(600):
            name = "".join(rng.choices(f'é,"" {breaks}', k=rng.choice([1, 2, 3, 9])))
            name *= 500 if brand_id == 300 else 1
            field = '"' + name.replace('"', '""') + '"'
            if brand_id % 7 == 0:
                name = field = '26" wheel'
            text += f"{brand_id},{field}" + rng.choice(["\n", "\r\n", "\n\r\n"])
            expected[brand_id, name] += 1
        (folder / file_name).write_bytes(text.encode())
    assert to_multiset(RetailData(spark, str(tmp_path)).raw(BRANDS)) == expected
    assert (
        to_multiset(RetailData(splitting_spark, str(tmp_path)).raw(BRANDS)) == expected
    )
    assert (
        len(
            to_multiset(
                read_file_lines(splitting_spark, str(folder)).select("file", "block")
            )
        )
        > 8
    )


def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    text = '"two\nlines",brand_id,brand_name\n,1,"a\n,2,b\n'
    assert to_multiset(read_csv_table(spark, tmp_path, BRANDS, text)) == Counter(
        [(1, '"a'), (2, "b")]
    )


def test_csv_read_fails_on_mismatched_headers(spark, tmp_path):
    folder = tmp_path / "stocks.csv"
    folder.mkdir()
    (folder / "east.csv").write_text("store_id,product_id,quantity,shelf.no\n1,2,3,4\n")
    (folder / "west.csv").write_text(
        "store_id,product_id,quantity,shelf.no\r\n5,6,7,8\r\n"
    )
    assert set(to_multiset(RetailData(spark, str(tmp_path)).raw(STOCKS))) == {
        (1, 2, "3"),
        (5, 6, "7"),
    }
    (folder / "north.csv").write_text(
        "product_id,store_id,quantity,shelf.no\n2,9,3,4\n"
    )
    with pytest.raises(ValueError, match="header of .* differs"):
        RetailData(spark, str(tmp_path)).raw(STOCKS).count()


def test_missing_optional_columns_are_null(spark, tmp_path):
    text = "staff_id,first_name,last_name,email,manager_id\n2,Bo,Teb,bo@x.example,1.0\n"
    expected = (2, "Bo", "Teb", "bo@x.example", None, None, None, 1)
    assert list(to_multiset(read_csv_table(spark, tmp_path, STAFFS, text))) == [
        expected
    ]


@pytest.mark.parametrize(
    "text", ["", "order_id,CUSTOMER_ID,order_status,order_date \n1,2,x,y\n"]
)
def test_missing_required_columns_are_listed_in_error(spark, tmp_path, text):
    with pytest.raises(
        MissingColumnsError, match="customer_orders lacks .*customer_id.*order_date"
    ):
        read_csv_table(spark, tmp_path, ORDERS, text)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for source in (str(tmp_path), {}):
        with pytest.raises(FileNotFoundError, match="products"):
            RetailData(spark, source).raw(PRODUCTS)


def test_source_columns_are_cast_to_declared_types(spark):
    ddl = "quantity double, store_id int, product_id double"
    stocks_df = create_small_df(
        spark, [(1e7, 1, 2.0), (float("nan"), 1, 3.0), (1.0, 1, 2.5)], ddl
    )
    accepted_df = RetailData(spark, {"stocks": stocks_df}).accepted(STOCKS)
    assert list(to_multiset(accepted_df)) == [(1, 2, 10_000_000)]


def test_customers_csv_round_trip_preserves_values_except_null_markers(spark, tmp_path):
    chars = [*'a,"\\ \t\n\r#\0é🚲', BOM]
    texts = [
        "".join(combo)
        for n in (1, 2, 3)
        for combo in itertools.product(chars, repeat=n)
    ]
    texts += ["00123", "x" * 1_200_000, " NULL", "none"]
    rows = [(customer_id, *[text] * 8) for customer_id, text in enumerate(texts)]
    rows += [(None,) * 9] * 2 + [(MAX_ID, *"abcdefgh"), (-MAX_ID - 1, *"abcdefgh")]
    null_marker_row = (1, "", "NULL", "null", "NA", "N/A", "NaN", "None", "n/a")

    result_df = customers_csv_round_trip(
        spark, make_source(spark, customers=[*rows, null_marker_row]), str(tmp_path)
    )
    expected = Counter([*rows, (1, *[None] * 8)])
    assert to_multiset(result_df) == expected
    assert (
        to_multiset(customers_csv_round_trip(spark, str(tmp_path), str(tmp_path)))
        == expected
    )


def test_exported_files_are_plain_csv(spark, tmp_path):
    row = (1, " a ", 'b"c', "d,e", "f\\", "g\nh", "i\rj", None, "007")
    customers_csv_round_trip(spark, make_source(spark, customers=[row]), str(tmp_path))
    header, written_row = read_csv_rows(tmp_path / "customers.csv")
    assert header[0] == "customer_id"
    assert written_row == ["1", *row[1:7], "", "007"]


def test_publish_replaces_table_and_archives_previous_version(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path / "table"))
    assert publish_table(spark.range(5), str(tmp_path / "table")).count() == 5
    (archived_path,) = (tmp_path / "_superseded").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_failed_write_or_move_preserves_existing_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_move = Location.move_to
    publish_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        publish_table(inject_failure(spark.range(5)), path)

    side_effects = iter([original_move, None, original_move])

    def fail_on_second_move(location, target):
        if (move_fn := next(side_effects)) is None:
            raise OSError("stopped")
        move_fn(location, target)

    monkeypatch.setattr(Location, "move_to", fail_on_second_move)
    with pytest.raises(OSError, match="stopped"):
        publish_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    def open_table():
        return BatchTable(spark, str(tmp_path), "id bigint")

    assert open_table().read().count() == 0
    open_table().add(spark.range(2), "first")
    open_table().add(spark.range(9), "first")
    with pytest.raises(Exception, match="stopped"):
        open_table().add(inject_failure(spark.range(3)), "second")
    assert (open_table().batches, open_table().read().count()) == (["first"], 2)
    open_table().add(spark.range(3), "second")
    assert (open_table().batches, open_table().read().count()) == (
        ["first", "second"],
        5,
    )
    with pytest.raises(ValueError, match="batch name"):
        open_table().add(spark.range(1), "../elsewhere")


def test_snapshots_limit_files_read_and_keep_merges_idempotent(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    for batch_id in (0, 1, 2, 3, 0, 3):
        table = MergedTable(
            spark, str(tmp_path), "key int, n bigint", sum_by_key, 2, key="key"
        )
        table.merge(
            create_small_df(spark, [(0, 1), (batch_id, 10)], "key int, n bigint"),
            str(batch_id),
        )
    assert set(to_multiset(table.read())) == {(0, 14), (1, 10), (2, 10), (3, 10)}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert set(to_multiset(table.touched_by("1"))) == {(0, 14), (1, 10)}


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_deletes_only_temporary_tables(spark, tmp_path):
    published_df = publish_table(spark.range(3), str(tmp_path / "table"))
    with temporary_tables():
        file, *_ = materialize(published_df).inputFiles()
    release_materialized(published_df)
    assert not Location(spark, file).exists() and published_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
