"""Unicode-aware trimming and case conversion, and helpers that report matching conditions by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_replace,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: `o'neil 29er` becomes `O'Neil 29Er`.

    `initcap` only splits on spaces, so a temporary space is inserted before each run and removed
    afterwards. Original spaces are doubled to distinguish them from the temporary ones.
    """
    spaced = regexp_replace(text, f"{_CASED}++| ", " $0")
    return regexp_replace(initcap(spaced), " ( ?)", "$1")


def clean_name(text: Column) -> Column:
    return title_case(strip(text))


def clean_email(text: Column) -> Column:
    return lower(strip(text))


def clean_code(text: Column) -> Column:
    return upper(strip(text))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
