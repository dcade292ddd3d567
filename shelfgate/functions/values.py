"""Parse numbers, ids and timestamps from exported text. Invalid input yields null, never an error.

Spark's casts are too permissive (`5d`, `NaN`, non-ASCII digits, `2023-1-2`), so each parser
validates the format first. Common formats, such as plain digits, skip the full validation.
The expressions avoid repeated subexpressions, which keeps the generated code for a whole row small
enough for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, replace, when

from shelfgate.functions.text import WHITE_SPACE
from shelfgate.schema import ColumnKind


def _padded_pattern(pattern: str) -> str:
    return rf"^[{WHITE_SPACE}]*+({pattern})[{WHITE_SPACE}]*+\z"


INTEGER_PATTERN = _padded_pattern(r"[+-]?\d++")
NUMBER_PATTERN = _padded_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")

# Years 1678 to 2261. Dates outside this range, such as 9999-12-31, are sentinels, not order times.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_PATTERN = _padded_pattern(rf"{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?")
_PLAIN_DATE_PATTERN = r"^20\d\d-\d\d-\d\d\z"
# Effectively zero values that a cast would reject (0e99) or take hours to parse (1e-999999999).
_UNDERFLOW_PATTERN = r"^[+-]?[0.]++[eE].*|^.*[eE]-0*+\d{5,}"


def _extract_number_text(text: Column) -> Column:
    """Extract a trimmed number with optional sign and exponent, or an empty string if invalid."""
    return regexp_replace(
        regexp_extract(text, NUMBER_PATTERN, 1), _UNDERFLOW_PATTERN, "0"
    )


def _normalize_integer_text(text: Column, digits: int, places: int) -> Column:
    """Format a number to `places` decimal places, dropping the fractional part if it is zero."""
    fixed_point = (
        _extract_number_text(text)
        .try_cast(f"decimal({digits + places},{places})")
        .try_cast("string")
    )
    return replace(fixed_point, lit("." + "0" * places))


def read_number(text: Column) -> Column:
    """Parse an exact decimal below 10^8, rounded half away from zero to four places."""
    validated = when(text.rlike("[^0-9.]"), _extract_number_text(text)).otherwise(text)
    return validated.try_cast(ColumnKind.NUMBER.read_type)


def read_count(text: Column) -> Column:
    """Parse like `read_number`, but accept only integers: `2.0` is 2 and `2.5` is null."""
    normalized = _normalize_integer_text(text, digits=8, places=4)
    return (
        when(text.rlike(r"^\d{1,8}+\z"), text).otherwise(normalized).try_cast("bigint")
    )


def read_year(text: Column) -> Column:
    return read_count(text).cast("int")


def read_id(text: Column) -> Column:
    """Parse a 64-bit id. Accepts `7.0`, which spreadsheets write when a column has missing values."""
    normalized = _normalize_integer_text(text, digits=19, places=19)
    return when(text.rlike("[^0-9]"), normalized).otherwise(text).try_cast("bigint")


def read_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD`, optionally with `HH:MM:SS` after a space or `T`, without a time zone."""
    validated = regexp_extract(text, _TIME_PATTERN, 1)
    is_plain_date = text.rlike(_PLAIN_DATE_PATTERN)
    return when(is_plain_date, text).otherwise(validated).try_cast("timestamp_ntz")


def clip(value: Column, low: int, high: int) -> Column:
    """Clamp a value to a range. Preserves nulls, unlike `least` and `greatest`."""
    return when(value < low, low).when(value > high, high).otherwise(value)
