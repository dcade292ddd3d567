"""Tests that task count, not task size, grows with input, regardless of session partition count."""

from collections import Counter
from datetime import date

import pytest

from shelfgate import jobs, sizes
from shelfgate.models.recommendations import recommend
from shelfgate.operators import itemsets
from shelfgate.session import create_small_df
from shelfgate.workspace import materialize
from tests.comparison import to_multiset
from tests.metrics import observed
from tests.sample_tables import make_valid_tables, write_tables

TASK_ROWS = 2_000
ORDER_COUNT = 30_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", TASK_ROWS, raising=False)


def order_item(order_id, item_id=1, product=1):
    return order_id, item_id, product, "1", "2", "0"


def test_duplicate_key_audit_has_bounded_task_size(spark_at_scale, tmp_path):
    items = [order_item(order_id) for order_id in range(ORDER_COUNT)] + [
        order_item(5),
        order_item(6, product=2),
    ]
    items += [order_item(-1)] * 10_000 + [
        order_item(-2, product=n % 6_000) for n in range(10_000)
    ]
    source = write_tables(tmp_path, make_valid_tables() | {"order_items": items})
    with observed(spark_at_scale) as metrics:
        actual = to_multiset(jobs.repeated_key_audit(spark_at_scale, source))
    expected = [(5, 1, 2, 1), (6, 1, 2, 2), (-1, 1, 10_000, 1), (-2, 1, 10_000, 6_000)]
    assert actual == Counter(("order_items", *row) for row in expected)
    assert max(metrics.rows_shuffled_to_tasks()) < 2 * TASK_ROWS


def test_column_profile_has_bounded_task_size(spark_at_scale, tmp_path):
    items = [order_item(order_id) for order_id in range(ORDER_COUNT)] + [
        order_item(None),
        order_item(7),
    ] * 10_000
    source = write_tables(tmp_path, make_valid_tables() | {"order_items": items})
    with observed(spark_at_scale) as metrics:
        profile = to_multiset(jobs.column_profile(spark_at_scale, source))
    assert (
        profile[
            "order_items",
            "order_id",
            len(items),
            10_000,
            0,
            ORDER_COUNT,
            5,
            "7",
            10_001,
        ]
        == 1
    )
    assert (
        profile["order_items", "quantity", len(items), 0, 0, 1, 1, "1", len(items)] == 1
    )
    assert max(metrics.rows_shuffled_to_tasks()) < 2 * TASK_ROWS


def test_product_pair_counting_has_bounded_task_size(
    spark_at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(itemsets, "_BASKETS_PER_PART", 200, raising=False)
    # Each of these products appears in three orders, and no pair co-occurs more than once.
    baskets = [
        [(start + offset) % 7_000 for offset in (0, 1, 3)] for start in range(7_000)
    ]
    baskets += [[-2, -1]] * 5_000 + [[-4, -3]] + [[-4, -3, *range(10_000, 10_040)]] * 2
    items = [
        order_item(order_id, product=p)
        for order_id, basket in enumerate(baskets)
        for p in basket
    ]
    source = write_tables(tmp_path, {"order_items": items})
    with observed(spark_at_scale) as metrics:
        pairs = jobs.products_bought_together(spark_at_scale, source).collect()
    assert sorted(map(tuple, pairs)) == [
        (-4, -3, 3, 1.0, 1.0, len(baskets) / 3),
        (-2, -1, 5_000, 1.0, 1.0, len(baskets) / 5_000),
    ]
    assert max(metrics.rows_shuffled_to_tasks()) < 4 * TASK_ROWS
    assert metrics.rows_scanned("in_small#") < 100


def test_order_backlog_aggregation_has_bounded_task_size(spark_at_scale, tmp_path):
    orders = [
        (n, n, "Placed", "2024-01-01", None, None, 1, 1) for n in range(ORDER_COUNT)
    ]
    items = [order_item(order_id) for order_id in range(ORDER_COUNT)] + [
        order_item(7)
    ] * 10_000
    source = write_tables(
        tmp_path / "tables", {"customer_orders": orders, "order_items": items}
    )
    with observed(spark_at_scale) as metrics:
        actual = to_multiset(jobs.stream_order_totals(spark_at_scale, source, tmp_path))
    item_counts = Counter(order_id for order_id, *_ in items)
    assert actual == Counter(
        (o, o, date(2024, 1, 1), n, n, 2.0 * n) for o, n in item_counts.items()
    )
    assert max(metrics.rows_shuffled_to_tasks()) < 2 * TASK_ROWS


def test_recommendation_candidates_are_not_shuffled_for_typical_customers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    purchased = {
        c: {(7 * c + offset) % 400 for offset in range(4)} for c in range(ORDER_COUNT)
    }
    # Popularity is nearly uniform, so these customers bought each category's top-ranked products.
    purchased |= {-count: set(range(count)) for count in (59, 60, 64, 300, 398)}
    rows = [(c, p, p % 4) for c, products in purchased.items() for p in products]
    ddl = "customer_id long, product_id long, category_id long"
    purchases_df = materialize(create_small_df(session, rows, ddl))
    with observed(session) as metrics:
        recommendations = to_multiset(recommend(purchases_df, picks=5))
    buyer_counts = Counter(p for _, p, _ in rows)
    category_counts = Counter(k for *_, k in rows)
    for customer in (0, 1, 57, -59, -60, -64, -300, -398):
        customer_category_counts = Counter(p % 4 for p in purchased[customer])
        affinity = {
            k: 8 + customer_category_counts[k] / (category_counts[k] / len(rows))
            for k in range(4)
        }
        ranked = sorted(
            (-buyer_counts[p] * affinity[p % 4], p)
            for p in set(buyer_counts) - purchased[customer]
        )
        expected = [(customer, rank, p) for rank, (_, p) in enumerate(ranked[:5], 1)]
        assert sorted(row for row in recommendations if row[0] == customer) == expected
    assert recommendations.total() == 5 * len(purchased) - 3
    assert sum(metrics.rows_shuffled_to_tasks()) < 3 * len(rows)
