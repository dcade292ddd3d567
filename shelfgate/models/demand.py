"""Weekly demand forecast per category: last year's baseline multiplied by a seasonal factor.

The seasonal factor is the ratio of sales in the same weeks of all prior years to their trailing
52-week baselines, so it also captures steady growth. Factors for low-volume categories are shrunk
towards the pooled factor across all categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from shelfgate.functions.measures import safe_divide, total, sum_columns
from shelfgate.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize

_WEEKS_PER_YEAR = 52
# A prior year is used only if at least this many preceding weeks are available for its baseline.
_MIN_LEVEL_WEEKS = 26
# Half-width in weeks of the centered moving average that smooths noise out of the seasonality.
_SMOOTHING = 3
# Weekly units at which a category's own seasonal factor and the pooled factor have equal weight.
_PRIOR_UNITS = 15
# Decimal sums do not depend on summation order, which keeps forecasts deterministic.
_DECIMAL_TYPE = "decimal(26,6)"


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 10, 7),
    weeks: int = 12,
    max_swing: int = 5,
) -> DataFrame:
    """Forecast units per category for `weeks` weeks from `cutoff`, using only earlier orders.

    The result also includes actual sales and a flat baseline, the trailing 52-week mean. Forecasts
    are clipped to within a factor of `max_swing` of the baseline to limit the effect of outliers.
    """
    if not 0 < weeks <= _WEEKS_PER_YEAR - _SMOOTHING:
        raise ValueError(f"weeks must lie between 1 and {_WEEKS_PER_YEAR - _SMOOTHING}")
    data = RetailData(spark, source, reads=[ORDER_ITEMS, ORDERS, PRODUCTS])
    order_lines = data.with_product(data.dated_lines("order_day"), "category_id")
    week = floor(datediff("order_day", lit(cutoff)) / 7).alias("week")
    weekly_sales = materialize(
        order_lines.groupBy("category_id", week).agg(*sum_columns("quantity"))
    )
    (first_week,) = weekly_sales.agg(F.min("week")).first()

    horizon = col("ahead")
    seasonal_units, baseline_units = _prior_year_totals(first_week or 0)
    history = (
        weekly_sales.withColumn("ahead", explode(lit(list(range(weeks)))))
        .groupBy("category_id", "ahead")
        .agg(
            _mean_units(horizon, 1).cast("bigint").alias("actual_quantity"),
            _mean_units(lit(-_WEEKS_PER_YEAR), _WEEKS_PER_YEAR).alias(
                "baseline_quantity"
            ),
            seasonal_units.cast(_DECIMAL_TYPE).alias("in_season"),
            baseline_units.cast(_DECIMAL_TYPE).alias("at_level"),
            F.min("week").alias("first_week"),
        )
        .where(col("first_week") < 0)
    )
    horizon_window = Window.partitionBy("ahead")
    pooled_totals = (
        F.sum(name).over(horizon_window) for name in ("in_season", "at_level")
    )
    pooled_factor = _shrink_seasonal_factor(*pooled_totals, lit(1), max_swing)
    seasonal_factor = _shrink_seasonal_factor(
        col("in_season"), col("at_level"), pooled_factor, max_swing
    )
    return history.select(
        "category_id",
        date_add(lit(cutoff), horizon * 7).alias("week_start"),
        "actual_quantity",
        "baseline_quantity",
        (col("baseline_quantity") * seasonal_factor).alias("forecast_quantity"),
    )


def _prior_year_totals(first_week: int) -> tuple[Column, Column]:
    """Return the forecast week's smoothed units and the baseline, each summed over prior years."""
    week, horizon = col("week"), col("ahead")

    def count_baseline_weeks(years_ago: Column) -> Column:
        """Count the weeks available for a prior year's baseline, or return null if too few."""
        available_weeks = least(
            -_WEEKS_PER_YEAR * years_ago - first_week, lit(_WEEKS_PER_YEAR)
        )
        return when(
            (years_ago >= 1) & (available_weeks >= _MIN_LEVEL_WEEKS), available_weeks
        )

    lag_years = F.round((horizon - week) / _WEEKS_PER_YEAR)
    in_window = F.abs(week + _WEEKS_PER_YEAR * lag_years - horizon) <= _SMOOTHING
    seasonal_units = total(
        when(in_window & count_baseline_weeks(lag_years).isNotNull(), col("quantity"))
    )
    baseline_units = (
        col("quantity") / count_baseline_weeks(floor((-week - 1) / _WEEKS_PER_YEAR))
    ).cast(_DECIMAL_TYPE)
    return seasonal_units / (2 * _SMOOTHING + 1), total(baseline_units)


def _mean_units(first_week: Column, weeks: int) -> Column:
    in_range = col("week").between(first_week, first_week + weeks - 1)
    return total(when(in_range, col("quantity"))) / weeks


def _shrink_seasonal_factor(
    seasonal_units: Column, baseline_units: Column, prior: Column, max_swing: int
) -> Column:
    factor = safe_divide(
        seasonal_units + _PRIOR_UNITS * prior, baseline_units + _PRIOR_UNITS
    )
    return least(greatest(factor, lit(1 / max_swing)), lit(max_swing))
