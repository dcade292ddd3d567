"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from collections import Counter
from pathlib import Path

import duckdb

from shelfgate.schema import EXPORTS, PRODUCT_UPDATES, STOCK_UPDATES, UPLOAD_FILES

TABLES = (*EXPORTS, STOCK_UPDATES, PRODUCT_UPDATES, UPLOAD_FILES)


def run_sql(statement, folder):
    """Run a SQL statement against the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(df):
    """Count the occurrences of each DataFrame row for order-independent comparison."""
    return Counter(to_tuples(df.toArrow()))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order and floating-point rounding errors."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:5]}, lacking {missing[:5]}"
    for row, expected_row in zip(extra, missing):
        assert all(map(_is_close, row, expected_row)), f"{row} should be {expected_row}"


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return value == wanted
