"""Helpers for source column names, which may contain any character or collide with internal ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def deduplicate_names(
    names: Iterable[str],
    taken: Iterable[str] = (),
    key: Callable[[str], str] = str.lower,
) -> list[str]:
    """Suffix duplicate or `taken` names, compared by `key`: `note`, `note.1`, `note.2`."""
    used_keys, result = set(map(key, taken)), []
    for name in names:
        candidates = chain([name], (f"{name}.{suffix}" for suffix in count(1)))
        result.append(
            next(
                candidate for candidate in candidates if key(candidate) not in used_keys
            )
        )
        used_keys.add(key(result[-1]))
    return result
