"""Calibrate decision thresholds from a histogram of all labelled scores."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, floor, greatest, least, lit

# Scores more than this many steps from zero are clamped to the outermost bins.
_MAX_ABS_BIN = 5_000
_SLOPES = [2 ** (power / 2) for power in range(-4, 9)]


@dataclass(frozen=True)
class Calibration:
    """A decision threshold and sigmoid slope. The default threshold is unreachable."""

    threshold: float = math.inf
    slope: float = 1.0

    def probability(self, score: Column) -> Column:
        """Map scores to [0, 1] with a sigmoid that equals 0.5 at the threshold."""
        return 1 / (1 + exp(self.slope * (self.threshold - score)))


def calibrate(scored_df: DataFrame, step: float, balanced: bool = False) -> Calibration:
    """Find the `score` threshold, to within `step`, that minimizes errors on the boolean `label`.

    With `balanced`, both classes get equal total weight. If either class is missing, the threshold
    is infinite.
    """
    single_group_df = scored_df.withColumn("group", lit(0))
    return calibrate_groups(single_group_df, step, balanced).get(0, Calibration())


def calibrate_groups(
    scored_df: DataFrame, step: float, balanced: bool = False
) -> dict[Hashable, Calibration]:
    """Like `calibrate`, for each value of the low-cardinality `group` column."""
    max_bin = lit(_MAX_ABS_BIN)
    scaled_score = least(greatest(col("score") / step, -max_bin), max_bin)
    counts_df = scored_df.groupBy("group", floor(scaled_score)).agg(
        count_if(~col("label")), count_if("label")
    )
    histograms = defaultdict(list)
    for group, bin_number, negatives, positives in counts_df.collect():
        histograms[group].append(((bin_number + 0.5) * step, negatives, positives))
    return {
        group: _fit_calibration(sorted(bins), step, balanced)
        for group, bins in histograms.items()
    }


def _fit_calibration(
    bins: list[tuple[float, int, int]], step: float, balanced: bool
) -> Calibration:
    scores, negatives, positives = zip(*bins)
    if not (sum(negatives) and sum(positives)):
        return Calibration()
    pos_weight = sum(negatives) / sum(positives) if balanced else 1
    # Candidate thresholds are midpoints between non-empty bins. Ties go to the highest threshold.
    errors, min_errors, threshold = sum(negatives), math.inf, math.inf
    for (score, negative, positive), next_score in zip(
        bins, [*scores[1:], scores[-1] + step]
    ):
        errors += pos_weight * positive - negative
        if errors <= min_errors:
            min_errors, threshold = errors, (score + next_score) / 2

    def log_loss(slope: float) -> float:
        margins = (slope * (score - threshold) for score in scores)
        return sum(
            negative * _softplus(margin) + pos_weight * positive * _softplus(-margin)
            for margin, negative, positive in zip(margins, negatives, positives)
        )

    return Calibration(threshold, min(_SLOPES, key=log_loss))


def _softplus(value: float) -> float:
    return max(value, 0) + math.log1p(math.exp(-abs(value)))
