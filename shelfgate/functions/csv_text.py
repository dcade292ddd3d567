"""CSV record and field parsing, shared by exported files and uploaded content.

Spark's built-in readers require a fixed schema and handle line endings inconsistently. The regexes
use possessive quantifiers, so they never backtrack and run in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Field values that are treated as null.
NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None")

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_OPEN_RECORD = rf'^(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def _strip_bom(content: Column) -> Column:
    return when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )


def split_records(content: Column) -> Column:
    """Split CSV into records, header first, skipping empty lines and keeping quoted newlines."""
    return regexp_extract_all(_strip_bom(content), lit(_RECORD), 0)


def ends_inside_quotes(record_prefix: Column) -> Column:
    """Check whether a record prefix ends inside a quoted field, meaning the record continues."""
    return record_prefix.contains('"') & record_prefix.rlike(_OPEN_RECORD)


def parse_header(content: Column) -> Column:
    """Return the fields of the first record without parsing the rest of the file."""
    return split_fields(regexp_extract(_strip_bom(content), _RECORD, 0))


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping embedded ones."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def null_if_token(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def format_field(value: Column) -> Column:
    """Format a string as a CSV field, quoting it if needed; null becomes an empty field."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    needs_quotes = value.rlike(rf'[",\r\n{BYTE_ORDER_MARK}]')
    return coalesce(when(needs_quotes, quoted), value, lit(""))
