"""Data quality checks expressed as aggregates, so that one table scan counts all violations."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from shelfgate.functions.measures import total
from shelfgate.schema import Range


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(isnull(name) for name in columns)


def lacks_at_sign(column: str) -> Column:
    return ~col(column).contains("@")


def outside(allowed: Range, value: Column | None = None) -> Column:
    """Return whether `value` (default: the range's column) is out of range; null for null input."""
    bounds = {
        operator.le: allowed.above,
        operator.lt: allowed.at_least,
        operator.gt: allowed.at_most,
    }
    value = col(allowed.column) if value is None else value
    return any_of(
        violates(value, bound)
        for violates, bound in bounds.items()
        if bound is not None
    )


@dataclass(frozen=True, eq=False)
class Check:
    """A named rule and the aggregate that counts its violations.

    `row_by_row` is true if the violation counts are additive across partitions of a table.
    """

    rule: str
    column_name: str
    violations: Column
    row_by_row: bool = True


def not_empty() -> Check:
    return Check("not_empty", "*", (count("*") == 0).cast("bigint"), row_by_row=False)


def not_null(*columns: str) -> Check:
    """Count the rows with a null in any of the columns."""
    return Check("not_null", ",".join(columns), count_if(any_null(columns)))


def unique(column: str, rule: str = "unique") -> Check:
    """Count duplicates after the first occurrence of each value, treating nulls as equal."""
    distinct_count = count_distinct(column) + (count(column) < count("*")).cast(
        "bigint"
    )
    return Check(rule, column, count("*") - distinct_count, row_by_row=False)


def has_at_sign(column: str) -> Check:
    return Check("has_at", column, count_if(lacks_at_sign(column)))


def in_range(allowed: Range, rule: str = "range") -> Check:
    return Check(rule, allowed.column, count_if(outside(allowed)))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: rule, column_name, violations, row_count and table_passed."""
    return _results(df, checks, count("*"))


def check_aggregates(checks: Sequence[Check]) -> list[Column]:
    """Return aggregate expressions that evaluate the checks as part of an existing aggregation."""
    counts = [
        check.violations.alias(f"_violations_{n}") for n, check in enumerate(checks)
    ]
    return [count("*").alias("_rows"), *counts]


def merge_check_aggregates(groups: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Merge per-group `check_aggregates` into `run_checks` output. `unique` is not supported."""
    summed = [
        (
            replace(check, violations=total(f"_violations_{n}"))
            if check.row_by_row
            else check
        )
        for n, check in enumerate(checks)
    ]
    return _results(groups, summed, total("_rows"))


def _results(df: DataFrame, checks: Sequence[Check], row_count: Column) -> DataFrame:
    results = (
        struct(
            lit(check.rule).alias("rule"),
            lit(check.column_name).alias("column_name"),
            check.violations.alias("violations"),
        )
        for check in checks
    )
    aggregated = df.agg(array(*results).alias("results"), row_count.alias("row_count"))
    passed = array_max("results.violations") == 0
    return aggregated.select(
        inline("results"), "row_count", passed.alias("table_passed")
    )


class ChecksFailed(RuntimeError):
    """Raised to stop downstream processing when a table fails its data quality checks."""


@dataclass(frozen=True)
class CheckReport:
    """The collected results of `run_checks`, used to decide whether processing should continue."""

    table_name: str
    results: Sequence[Row]

    @property
    def passed(self) -> bool:
        return self.results[0].table_passed

    @property
    def row_count(self) -> int:
        return self.results[0].row_count

    @property
    def broken_rules(self) -> str:
        failed = (row for row in self.results if row.violations)
        return "; ".join(
            f"{row.rule}({row.column_name}): {row.violations}" for row in failed
        )

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise ChecksFailed(f"{self.table_name} breaks {self.broken_rules}")
