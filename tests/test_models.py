"""Model tests covering holdout accuracy, data leakage and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, pmod, upper, when

from shelfgate import jobs
from shelfgate.crosscheck import with_views
from shelfgate.models.recommendations import recommend
from shelfgate.session import create_small_df
from tests.comparison import assert_same_rows, to_multiset, run_sql, to_tuples
from tests.sample_tables import make_source, make_edge_case_tables, make_valid_tables

MODEL_JOBS = [
    jobs.category_demand_forecast,
    jobs.customer_segments,
    jobs.late_shipment_risk,
    jobs.product_category_suggestions,
    jobs.product_recommendations,
]


@pytest.fixture(scope="module")
def generated_dir(data_dir):
    return str(data_dir / "sf0.01")


def override_tables(source_dir, overrides):
    return dict.fromkeys(make_valid_tables(), source_dir) | overrides


@pytest.mark.parametrize("model", MODEL_JOBS)
def test_empty_input_produces_no_predictions(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()


def test_forecast_beats_flat_baseline(spark, generated_dir):
    weeks = jobs.category_demand_forecast(spark, generated_dir).collect()
    error = sum(abs(week.forecast_quantity - week.actual_quantity) for week in weeks)
    assert error <= 0.75 * sum(
        abs(week.baseline_quantity - week.actual_quantity) for week in weeks
    )


def test_forecast_has_exact_actuals_and_ignores_orders_after_cutoff(spark, odd_dir):
    expected_sql = with_views(
        """SELECT category_id, DATE '2024-10-07' + 7 * week::INT AS week_start,
            sum(if(order_day - week_start BETWEEN 0 AND 6, quantity, 0))::BIGINT AS actual_quantity,
            sum(if(DATE '2024-10-07' - order_day BETWEEN 1 AND 364, quantity, 0)) / 52
                AS baseline_quantity
        FROM dated_lines JOIN accepted_products USING (product_id),
            (SELECT range AS week, DATE '2024-10-07' + 7 * range::INT AS week_start FROM range(12))
        GROUP BY category_id, week HAVING min(order_day) < '2024-10-07'"""
    )
    forecast = jobs.category_demand_forecast(spark, odd_dir)
    assert_same_rows(
        forecast.drop("forecast_quantity").toArrow(), run_sql(expected_sql, odd_dir)
    )
    assert all(0 <= row.forecast_quantity < math.inf for row in forecast.collect())

    orders = make_edge_case_tables()["customer_orders"]
    held_out_ids = {row[0] for row in orders if (row[3] or "") >= "2024-10-07"}
    train_source = make_source(
        spark, customer_orders=[row for row in orders if row[0] not in held_out_ids]
    )
    train_only_forecast = jobs.category_demand_forecast(
        spark, override_tables(odd_dir, train_source)
    )
    assert to_multiset(train_only_forecast.drop("actual_quantity")) == to_multiset(
        forecast.drop("actual_quantity")
    )


def test_forecast_trains_on_full_history(spark):
    weeks = range(-10 * 52, 0)
    order_dates = {
        week: str(date(2024, 10, 7) + timedelta(weeks=week)) for week in weeks
    }
    orders = [
        (week, 1, "Shipped", order_dates[week], None, None, 1, 1) for week in weeks
    ]

    def forecast_first_week(peak):
        units = {
            week: peak if week in (-6 * 52, -7 * 52, -8 * 52) else 10 for week in weeks
        }
        order_items = [(week, 1, 1, str(units[week]), "1", "0") for week in weeks]
        tables = make_valid_tables() | {
            "customer_orders": orders,
            "order_items": order_items,
        }
        forecast = jobs.category_demand_forecast(
            spark, make_source(spark, **tables), weeks=1
        )
        return forecast.first().forecast_quantity

    assert forecast_first_week(10) == pytest.approx(10, rel=1e-4)
    assert forecast_first_week(500) > 20


def test_late_shipment_model_meets_auc_threshold_and_is_reusable(
    spark, generated_dir, tmp_path
):
    risk = jobs.late_shipment_risk(spark, generated_dir, tmp_path)
    labeled = risk.dropna().toArrow().to_pandas()
    n_late = labeled.was_late.sum()
    ranks = labeled.late_probability.rank()
    auc = (ranks[labeled.was_late].sum() - n_late * (n_late + 1) / 2) / (
        n_late * (len(labeled) - n_late)
    )
    assert auc >= 0.80
    assert abs(labeled.late_probability.mean() - labeled.was_late.mean()) <= 0.05
    assert to_multiset(risk) <= to_multiset(
        jobs.score_late_shipments(spark, generated_dir, str(tmp_path))
    )


def test_all_held_out_orders_are_scored_without_label_leakage(spark, odd_dir):
    expected_sql = with_views(
        """SELECT order_id, shipped_day > required_day AS was_late FROM dated_orders
        WHERE required_day IS NOT NULL AND order_day >= '2024-07-01'"""
    )
    risk = jobs.late_shipment_risk(spark, odd_dir)
    assert_same_rows(
        risk.drop("late_probability").toArrow(), run_sql(expected_sql, odd_dir)
    )
    probabilities = dict(risk.drop("was_late").collect())
    assert all(0 <= probability <= 1 for probability in probabilities.values())

    masked_orders = [
        (
            (*row[:2], row[2] and "Placed", *row[3:5], None, *row[6:])
            if row[0] in probabilities
            else row
        )
        for row in make_edge_case_tables()["customer_orders"]
    ]
    source = override_tables(odd_dir, make_source(spark, customer_orders=masked_orders))
    masked_probabilities = dict(
        jobs.late_shipment_risk(spark, source).drop("was_late").collect()
    )
    assert masked_probabilities == pytest.approx(probabilities, abs=1e-6)


@pytest.mark.parametrize(
    ("shipped", "chance"), [(None, 0.5), ("2024-01-02", 0), ("2024-02-02", 1)]
)
def test_empty_or_single_class_training_set_yields_a_probability(
    spark, shipped, chance
):
    orders = [
        (1, 1, "Shipped", "2024-01-01", "2024-01-05", shipped, 1, 1),
        (2, 1, "Placed", "2024-08-01", "2024-08-05", None, None, None),
    ]
    risk = jobs.late_shipment_risk(
        spark, make_source(spark, customer_orders=orders, order_items=[])
    )
    assert risk.collect() == [(2, None, chance)]


def test_segments_are_compact_and_converged(spark, generated_dir):
    customers = jobs.customer_segments(spark, generated_dir).toArrow().to_pandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "total_sales"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = pd.DataFrame(points).groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), customers.segment].sum()
        <= 0.42 * (points**2).sum()
    )


def test_segment_features_match_rfm_metrics(spark, odd_dir):
    segments = jobs.customer_segments(spark, odd_dir)
    rfm_cols = segments.columns[:4]
    assert to_multiset(segments.select(rfm_cols)) == to_multiset(
        jobs.customer_rfm(spark, odd_dir).select(rfm_cols)
    )


@pytest.mark.parametrize("days", [1, 3])
def test_identical_customers_share_a_segment_with_few_distinct_points(spark, days):
    orders = [
        (n, n, "Placed", f"2024-01-0{1 + n % days}", None, None, 1, 1)
        for n in range(12)
    ]
    segments = jobs.customer_segments(
        spark, make_source(spark, customer_orders=orders, order_items=[])
    )
    assert len(to_multiset(segments.select("recency_days", "segment"))) == days
    assert len(to_multiset(segments.select("segment"))) == days


def get_purchases_and_recommendations(spark, source_dir):
    history = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    purchases_sql = with_views(
        """SELECT customer_id, product_id, order_day < '2024-07-01'
        FROM dated_lines JOIN accepted_products USING (product_id)"""
    )
    for customer, product, is_before_cutoff in to_tuples(
        run_sql(purchases_sql, source_dir)
    ):
        (history if is_before_cutoff else held_out)[customer].add(product)
    for customer, rank, product in sorted(
        jobs.product_recommendations(spark, source_dir).collect()
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return history, held_out, recommended


def test_recommendations_beat_popularity_baseline(spark, generated_dir):
    history, held_out, recommended = get_purchases_and_recommendations(
        spark, generated_dir
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: [p for p in popular if p not in purchased][:5]
        for c, purchased in history.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(held_out[customer] & set(recommendations[customer]))
            for customer in history
        )

    assert count_hits(recommended) >= 1.2 * count_hits(baseline)
    assert sum(set(recommended[c]) != set(baseline[c]) for c in history) >= 0.2 * len(
        history
    )


def test_recommends_five_unpurchased_products_per_customer_when_available(
    spark, odd_dir
):
    history, _, recommended = get_purchases_and_recommendations(spark, odd_dir)
    candidates = set().union(*history.values())
    assert set(recommended) <= set(history)
    for customer, purchased in history.items():
        assert len(recommended[customer]) == len(
            set(recommended[customer]) & (candidates - purchased)
        )
        assert len(recommended[customer]) == min(5, len(candidates - purchased))


def test_candidate_pruning_matches_exhaustive_scoring(either_spark):
    history = {
        c: {p for p in range(40) if (c * c + p) % (p + 2) == 0} | {0} for c in range(60)
    }
    history |= {60: set(range(38)), 61: set(range(40))}
    rows = [(c, p, p % 4) for c, products in history.items() for p in products]
    buyer_counts = Counter(p for _, p, _ in rows)
    category_counts = Counter(k for *_, k in rows)

    def score(customer, product):
        same_category_count = sum(
            other % 4 == product % 4 for other in history[customer]
        )
        return buyer_counts[product] * (
            8 + same_category_count / (category_counts[product % 4] / len(rows))
        )

    expected = Counter(
        (c, rank, product)
        for c in history
        for rank, product in enumerate(
            sorted(set(buyer_counts) - history[c], key=lambda p: (-score(c, p), p))[:5],
            1,
        )
    )
    schema = "customer_id long, product_id long, category_id long"
    assert (
        to_multiset(recommend(create_small_df(either_spark, rows, schema), picks=5))
        == expected
    )


def test_category_suggestions_meet_accuracy_threshold(spark, generated_dir):
    held_out = (
        jobs.product_category_suggestions(spark, generated_dir).dropna().collect()
    )
    assert sum(label == prediction for _, label, prediction in held_out) >= 0.7 * len(
        held_out
    )


def test_suggestions_use_every_token_in_large_vocabulary(spark):
    model_number = col("id") % 120_001
    products = spark.range(360_003).select(
        col("id").alias("product_id"),
        concat(lit("Bike m"), model_number).alias("product_name"),
        lit(1).alias("brand_id"),
        pmod(F.hash(model_number), lit(4)).alias("category_id"),
    )
    source = make_source(spark, categories=[(n, "Any") for n in range(4)]) | {
        "products": products
    }
    is_correct = (col("known_category_id") == col("suggested_category_id")).cast("int")
    assert (
        jobs.product_category_suggestions(spark, source)
        .select(avg(is_correct))
        .first()[0]
        == 1
    )


def test_suggestions_ignore_case_whitespace_and_held_out_labels(spark, generated_dir):
    held_out = col("product_id") % 5 == 0
    perturbed_products = spark.read.parquet(
        f"{generated_dir}/products.parquet"
    ).withColumns(
        {
            "product_name": concat(lit("\t"), upper("product_name"), lit("\xa0")),
            "category_id": when(held_out, 1).otherwise(col("category_id")),
        }
    )
    suggestions = (
        to_multiset(
            jobs.product_category_suggestions(spark, source).drop("known_category_id")
        )
        for source in (
            generated_dir,
            override_tables(generated_dir, {"products": perturbed_products}),
        )
    )
    assert next(suggestions) == next(suggestions)


def test_edge_case_products_get_a_category_seen_in_training(spark, odd_dir):
    labels_sql = with_views(
        """SELECT product_id, c.category_id
        FROM accepted_products p LEFT JOIN accepted_categories c ON p.category_id = c.category_id"""
    )
    labels = dict(to_tuples(run_sql(labels_sql, odd_dir)))
    to_predict = {
        p: category for p, category in labels.items() if category is None or p % 5 == 0
    }
    suggestions = jobs.product_category_suggestions(spark, odd_dir).collect()
    assert sorted(row[:2] for row in suggestions) == sorted(to_predict.items())
    assert {row[2] for row in suggestions} <= {
        labels[p] for p in labels if p not in to_predict
    }


@pytest.mark.parametrize(("categories", "expected"), [([], None), ([(2, "Wheels")], 2)])
def test_suggestions_with_zero_or_one_training_category(spark, categories, expected):
    source = make_source(
        spark, products=make_valid_tables()["products"], categories=categories
    )
    suggestions = jobs.product_category_suggestions(spark, source).collect()
    assert {row.suggested_category_id for row in suggestions} == {expected}
