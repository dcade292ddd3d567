"""Test size-bounded sampling and threshold calibration."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lpad, when

from shelfgate.llm.calibration import calibrate
from shelfgate.llm.sampling import balanced_sample
from shelfgate.session import create_small_df
from tests.comparison import to_multiset


def test_sample_is_bounded_balanced_and_deterministic(spark):
    label = when(col("id") < 10, "rare").otherwise((col("id") % 2).cast("string"))
    is_duplicate = (col("id") >= 10) & (col("id") % 3 == 0)
    text = lpad(when(is_duplicate, "hot").otherwise(col("id").cast("string")), 100, ".")
    examples_df = spark.range(60_000).select(label.alias("label"), text.alias("text"))
    sample_df = balanced_sample(examples_df, max_bytes=150_000)
    bytes_by_label = dict(
        sample_df.groupBy("label").agg(F.sum(length("text"))).collect()
    )
    assert bytes_by_label.pop("rare") == 1_000
    assert all(45_000 < size <= 50_000 for size in bytes_by_label.values())
    assert to_multiset(sample_df) == to_multiset(
        balanced_sample(examples_df.repartition(3), max_bytes=150_000)
    )


def test_duplicates_do_not_count_toward_byte_budget(spark):
    duplicate_rows = [("few", "a" * 100), ("many", "b" * 100)]
    unique_rows = [("many", f"{number:0100}") for number in range(9)]
    examples_df = create_small_df(
        spark, duplicate_rows * 50 + unique_rows, "label string, text string"
    )
    sample_df = balanced_sample(examples_df, max_bytes=2_000)
    assert sorted(map(tuple, sample_df.collect())) == sorted(
        duplicate_rows + unique_rows
    )


def test_threshold_minimizes_classification_error(spark):
    rows = (
        [(-1.0, False)] * 80
        + [(1.0, False)] * 10
        + [(1.0, True)] * 5
        + [(3.0, True)] * 5
    )
    scored_df = create_small_df(spark, rows, "score double, label boolean")
    unweighted = calibrate(scored_df, 0.01)
    balanced = calibrate(scored_df, 0.01, balanced=True)
    assert (unweighted.threshold, balanced.threshold) == pytest.approx(
        (2, 0), abs=0.011
    )
    predictions_df = scored_df.select(
        "score", unweighted.probability(col("score")) >= 0.5
    ).distinct()
    assert dict(predictions_df.collect()) == {-1: False, 1: False, 3: True}
