"""Tests for physical plan properties that job performance on large tables depends on."""

import re

import pytest
from pyspark.sql.functions import col, lit, repeat, sign, when

from shelfgate import jobs
from shelfgate.operators.joins import compute_hot_key_salts, join_dimension
from shelfgate.schema import ORDER_ITEMS
from shelfgate.sources.retail import RetailData
from shelfgate.uploads.records import (
    get_export_files,
    parse_selected_fields,
    with_typed_columns,
)
from shelfgate.workspace import materialize

# The JVM interprets longer methods instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_order_items_parse_numbers_once_and_push_down_null_id_filters(
    spark, odd_dir, plan
):
    order_items_plan = plan(RetailData(spark, odd_dir).lines())
    assert order_items_plan.count("RLIKE") == 3
    assert (
        "[IsNotNull(order_id), IsNotNull(item_id), IsNotNull(product_id)]"
        in order_items_plan
    )


def test_validation_scans_once_and_prunes_unchecked_columns(spark, odd_dir, plan):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan(jobs.validate_stores(spark, odd_dir))
    )
    assert read_schemas == ["store_id:bigint,store_name:string"]


def test_order_deduplication_avoids_sort_aggregate(spark, odd_dir, plan):
    assert "SortAggregate" not in plan(jobs.open_order_backlog(spark, odd_dir))


def test_large_dimension_is_not_broadcast_when_size_is_underestimated(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    padding = {f"text_{i}": lit("") for i in range(20)}
    table = materialize(session.range(100_000).withColumns(padding))
    ids = table.select("id")
    assert "BroadcastExchange" in plan(table.join(ids, "id"))
    assert "BroadcastExchange" not in plan(join_dimension(table, ids, "id"))
    assert "BroadcastExchange" not in plan(
        join_dimension(table.withColumn("id", sign("id")), ids, "id")
    )


def test_highly_compressed_dimension_is_not_broadcast(spark, plan):
    names = materialize(
        spark.range(40_000).withColumn("name", repeat(lit("ab"), 2_000))
    )
    assert "BroadcastExchange" in plan(spark.range(10**9).join(names, "id"))
    assert "BroadcastExchange" not in plan(
        join_dimension(spark.range(10**5), names, "id")
    )


def test_salt_counts_are_proportional_to_key_frequency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    key = (
        when(col("id") % 3 == 0, -1).when(col("id") % 30 == 1, -2).otherwise(col("id"))
    )
    salt_counts = compute_hot_key_salts(
        session.range(2_000_000).withColumn("key", key), ["key"]
    )
    assert sorted(salt_counts.values()) == [
        pytest.approx(27, abs=4),
        pytest.approx(267, abs=12),
    ]


def test_hot_key_detection_does_not_recompute_upstream_join(spark_at_scale, plan):
    ids = spark_at_scale.range(1_000)
    join_plan = plan(join_dimension(ids.join(ids, "id"), ids, "id"), "simple")
    assert join_plan.count("SortMergeJoin") == 1


def test_hot_key_salts_are_cached_per_stored_table_and_key(spark_at_scale, tmp_path):
    spark_at_scale.range(9_000).withColumn("key", lit(1)).write.parquet(
        path := f"{tmp_path}/t"
    )
    first, second = (
        compute_hot_key_salts(spark_at_scale.read.parquet(path), ["key"])
        for _ in range(2)
    )
    assert first and second is first


def test_widest_row_parser_stays_under_jit_method_limit(spark, odd_dir, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    columns = list(ORDER_ITEMS.columns)
    records = parse_selected_fields(
        get_export_files(RetailData(session, odd_dir)), lit(columns)
    )
    generated_code = plan(with_typed_columns(records, ORDER_ITEMS, columns), "codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
