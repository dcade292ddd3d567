"""Row-level validation, so that a few invalid rows need not fail an entire table.

A row is accepted if no required column is null or an unparsable number, and it passes its table's
email and range rules. Where the id must be unique, exact duplicates are deduplicated. Rows that
share an id but differ in any column are all rejected, since the correct one cannot be determined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
)

from shelfgate.functions.text import first_matching_name
from shelfgate.functions.values import read_count, read_number, read_time, read_year
from shelfgate.operators.checks import any_null, any_of, lacks_at_sign, outside
from shelfgate.operators.frames import compute_once, replicate_rows
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import AS_EXPORTED, MALFORMED, ColumnKind, Table
from shelfgate.workspace import materialize, materialize_for_size_stats

ACCEPTED = "accepted"
NUMBER_PARSERS = {
    ColumnKind.NUMBER: read_number,
    ColumnKind.COUNT: read_count,
    ColumnKind.YEAR: read_year,
}


def with_numbers(
    rows: DataFrame, table: Table, only: Sequence[str] | None = None
) -> DataFrame:
    """Parse the table's numeric columns that are still strings, optionally limited to `only`."""
    return compute_once(
        rows,
        _parse_numeric_columns(rows, table, table.columns if only is None else only),
    )


def with_stored_row(rows: DataFrame) -> DataFrame:
    """Copy each row into the `stored` struct so that it can be quarantined unmodified."""
    return rows.withColumn("stored", struct(*rows.columns))


def row_violations(table: Table) -> dict[str, Column]:
    """Map each row-level violation to its predicate. Numeric columns must already be parsed."""
    violations = {"null_value": any_null(table.required)}
    if table.email:
        violations["bad_email"] = lacks_at_sign(table.email)
    if table.ranges:
        violations["out_of_range"] = any_of(map(outside, table.ranges))
    return violations


def get_accepted_rows(
    rows: DataFrame, table: Table, derived_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the accepted rows with numbers and timestamps parsed, plus any `derived_cols`."""
    valid = with_numbers(rows, table, table.required).where(
        ~any_of(row_violations(table).values())
    )
    if not table.unique_id:
        return valid.withColumns(derived_cols) if derived_cols else valid
    timestamps = {
        name: read_time(col(name))
        for name, kind in table.columns.items()
        if kind is ColumnKind.TIME
    }
    versions = valid.distinct().withColumns(
        {
            **_parse_numeric_columns(valid, table, table.columns),
            **timestamps,
            **(derived_cols or {}),
        }
    )
    first_values = (
        first(name).alias(name) for name in versions.columns if name != table.unique_id
    )
    per_id = versions.groupBy(table.unique_id).agg(
        count("*").alias("_versions"), *first_values
    )
    return per_id.where(col("_versions") == 1).select(*versions.columns)


def validate_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return every row unchanged with its validation `outcome`, scanning the input only once.

    The outcome is the first match among malformed, null_value, bad_email, out_of_range,
    conflicting_id, repeat and accepted. Rows sharing an id are compared on all columns except
    `AS_EXPORTED`.
    """
    violations = (
        {"malformed": isnotnull(MALFORMED)} if MALFORMED in rows.columns else {}
    )
    outcome = first_matching_name(violations | row_violations(table)).alias("outcome")
    validated = with_numbers(with_stored_row(rows), table, table.required).select(
        "stored.*", outcome
    )
    if table.unique_id:
        validated = _flag_duplicate_ids(validated, table.unique_id)
    return validated.fillna(ACCEPTED, ["outcome"])


def _flag_duplicate_ids(validated: DataFrame, key: str) -> DataFrame:
    compare_cols = [name for name in validated.columns if name != AS_EXPORTED]
    passthrough_cols = (
        first(name).alias(name)
        for name in validated.columns
        if name not in compare_cols
    )
    duplicate_count = (count("*") - 1).alias("_spare")
    versions = materialize(
        validated.groupBy(*compare_cols).agg(duplicate_count, *passthrough_cols)
    )
    conflicting_ids = (
        versions.where(isnull("outcome")).groupBy(key).count().where(col("count") > 1)
    )
    conflicts = conflicting_ids.select(key, lit("conflicting_id").alias("_clash"))
    flagged = join_dimension(
        versions, materialize_for_size_stats(conflicts), key, "left"
    )
    deduplicated = flagged.withColumn("outcome", coalesce("outcome", "_clash"))
    duplicates = replicate_rows(deduplicated, "_spare", "_copy").fillna(
        "repeat", ["outcome"]
    )
    return deduplicated.select(*validated.columns).union(
        duplicates.select(*validated.columns)
    )


def _parse_numeric_columns(
    rows: DataFrame, table: Table, names: Sequence[str]
) -> dict[str, Column]:
    dtypes = dict(rows.dtypes)
    return {
        name: NUMBER_PARSERS[table.columns[name]](col(name))
        for name in names
        if table.columns[name] in NUMBER_PARSERS and dtypes[name] == "string"
    }
