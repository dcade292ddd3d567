"""Tests that order items are shuffled with only the columns needed downstream."""

from collections import Counter
from datetime import date

import pytest

from shelfgate import jobs
from shelfgate.session import half_sized_tasks
from tests.comparison import to_multiset
from tests.metrics import observed
from tests.sample_tables import write_tables

HOT_KEY_ROWS = 2_000
UNUSED_IDS = range(100, 5_000)


def order(order_id, order_date, store=1, customer=7):
    return order_id, customer, "Placed", order_date, None, None, store, 1


def order_item(order_id, product, quantity="1"):
    return order_id, 1, product, quantity, "4", "0.5"


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    # Synthetic data: one hot product key, plus nulls, duplicates, conflicts and unparseable values.
    stores = [
        *[(1, " web shop")] * 2,
        (2, "north"),
        (2, "south"),
        (3, None),
        (None, "x"),
    ]
    tables = {
        "brands": [(1, "acme "), (1, "acme "), (2, "one"), (2, "other"), (None, "x")],
        "categories": [
            (1, "road"),
            (1, "road"),
            (2, ""),
            (3, "one"),
            (3, "other"),
            (None, "x"),
        ],
        "stores": [(*store, *[None] * 6) for store in stores],
        "products": [
            *[(1, "chain", 1, 1, "2021", "1")] * 2,
            (2, "bell", 2, 2, None, None),
            (3, "lamp", 9, 3, "2021", "1"),
            (4, "pump", 1, 1, "2021", "1"),
            (4, "pump", 1, 1, "2022", "1"),
            (5, None, 1, 1, "2021", "1"),
            *((n, "spoke", 1, 1, "2021", "1") for n in UNUSED_IDS),
        ],
        "customer_orders": [
            *[order(1, "2024-01-31 23:59:59")] * 2,
            order(2, "2024-03-01", store=2),
            order(3, "31.01.2024", store=None),
            order(4, "2024-01-05"),
            order(4, "2024-01-05", customer=8),
            order(None, "2024-01-05"),
            *(order(n, "2024-01-05") for n in UNUSED_IDS),
        ],
        "order_items": [
            *[order_item(1, 1)] * HOT_KEY_ROWS,
            *(order_item(2, product) for product in (2, 3, 4, 5, None)),
            *(order_item(order_id, 1) for order_id in (3, 4, 9, None)),
            order_item(1, 1, quantity="many"),
            (1, None, 1, "1", "4", "0.5"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


def test_monthly_sales_shuffles_only_required_columns(spark_at_scale, skewed_dir):
    with observed(spark_at_scale) as metrics:
        jobs.monthly_category_sales(spark_at_scale, skewed_dir)
    agg_cols = {"product_id", "quantity", "list_price", "discount"}
    item_shuffles = [
        cols - {"_salt"} for cols in metrics.shuffled_columns() if agg_cols <= cols
    ]
    assert {tuple(cols - agg_cols) for cols in item_shuffles} == {
        ("order_id",),
        ("order_month",),
    }


def test_monthly_sales_counts_duplicates_and_excludes_invalid_items(
    either_spark, skewed_dir
):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    sales = 2.0 * HOT_KEY_ROWS
    assert to_multiset(
        jobs.monthly_category_sales(either_spark, skewed_dir)
    ) == Counter(
        [
            ("road", january, HOT_KEY_ROWS, sales, sales, None),
            ("road", february, 0, 0.0, sales, None),
            ("road", march, 0, 0.0, sales, None),
            ("", january, 0, 0.0, 0.0, None),
            ("", february, 0, 0.0, 0.0, None),
            ("", march, 1, 2.0, 2.0, None),
        ]
    )


@pytest.fixture(scope="module")
def spark_between(spark):
    """Return a session that broadcasts small lookups but not tables with thousands of rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


def test_fact_table_shuffles_ids_instead_of_names_for_small_dimensions(
    spark_between, skewed_dir
):
    with observed(spark_between) as metrics:
        jobs.sales_fact_table(spark_between, skewed_dir)
    shuffles = metrics.shuffled_columns()
    shuffled_cols = set().union(
        *(cols for cols in shuffles if {"quantity", "_salt"} & cols)
    )
    assert shuffled_cols >= {"_salt", "store_id", "brand_id", "category_id"}
    assert not shuffled_cols & {"store_name", "brand_name", "category_name"}
    assert not shuffled_cols & {"order_status", "shipped_date", "street", "model_year"}


def test_large_dimensions_add_no_fact_table_shuffles(spark_at_scale, skewed_dir):
    with observed(spark_at_scale) as metrics:
        jobs.sales_fact_table(spark_at_scale, skewed_dir)
    item_shuffles = {
        frozenset(cols) for cols in metrics.shuffled_columns() if "quantity" in cols
    }
    assert len(item_shuffles) == 3


@pytest.mark.parametrize("session", ["spark", "spark_between", "spark_at_scale"])
def test_fact_table_keeps_all_accepted_items_including_unmatched(
    request, session, skewed_dir
):
    january = (date(2024, 1, 31), 7, 1)
    march = (date(2024, 3, 1), 7, 2)
    product_attrs = ("Chain", "Acme", "Road")
    measures = (1, 2.0)
    assert to_multiset(
        jobs.sales_fact_table(request.getfixturevalue(session), skewed_dir)
    ) == Counter(
        [
            *[(1, 1, 1, *january, *product_attrs, "Web Shop", *measures)]
            * HOT_KEY_ROWS,
            (2, 1, 2, *march, "Bell", None, "", None, *measures),
            (2, 1, 3, *march, "Lamp", None, None, None, *measures),
            *((2, 1, product, *march, *[None] * 4, *measures) for product in (4, 5)),
            (3, 1, 1, None, 7, None, *product_attrs, None, *measures),
            *(
                (order_id, 1, 1, *[None] * 3, *product_attrs, None, *measures)
                for order_id in (4, 9)
            ),
        ]
    )


@pytest.mark.parametrize(("own", "halved"), [(None, 32 << 20), ("8m", 4 << 20)])
def test_advisory_partition_size_is_restored_after_failure(spark, own, halved):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if own:
        session.conf.set(conf_key, own)
    with pytest.raises(OSError), half_sized_tasks(session):
        assert session.conf.get(conf_key) == str(halved)
        raise OSError
    assert session.conf.get(conf_key, None) == own
