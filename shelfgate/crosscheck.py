"""DuckDB reference queries for cross-checking job output on small datasets.

Each job has a `<job>.sql` file next to its code, written for clarity rather than scale. Queries can
reference each other by name, and the `*_views.sql` files define shared views, each under a
`-- view:` header. `$name(column)` expands to one of the macros below.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
# `#1` and `#2` are placeholders for the macro arguments.
_SQL_MACROS = {
    "strip": f"regexp_replace(#1, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "upper": "upper(replace($strip(#1), 'ß', 'SS'))",
    "title": (
        "CASE WHEN $strip(#1) = '' THEN '' ELSE array_to_string(list_transform("
        f"regexp_extract_all($strip(#1), '[{_CASED}]+|[^{_CASED}]+'), "
        "lambda w: if(w[1] = 'ß', 'Ss', upper(w[1])) || lower(w[2:])), '') END"
    ),
    "numeric": r"regexp_full_match($strip(#1), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')",
    "exact": "CASE WHEN $numeric(#1) THEN try_cast($strip(#1) AS DECIMAL(38, 18)) END",
    "number": "try_cast($exact(#1) AS DECIMAL(12, 4))",
    "whole": "CASE WHEN $number(#1) % 1 = 0 THEN $number(#1)::BIGINT END",
    "id": "CASE WHEN $exact(#1) = trunc($exact(#1)) THEN try_cast($exact(#1) AS BIGINT) END",
    "time": (
        "CASE WHEN $strip(#1)[:4] BETWEEN '1678' AND '2261' AND regexp_full_match($strip(#1), "
        r"'\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') "
        "THEN try_cast($strip(#1) AS TIMESTAMP) END"
    ),
    "field": "fields[list_position(header, '#1')]",
    "scaled": "replace(abs(#1)::DECIMAL(38, 8)::VARCHAR, '.', '')::HUGEINT",
    # Divide the first argument by the second and round half to even at two decimal places.
    "rounded": (
        "(sign(#1) * (($scaled(#1) + #2 * 500000) // nullif(#2 * 1000000, 0) "
        "- ($scaled(#1) % nullif(#2 * 2000000, 0) = #2 * 500000)::INT))::DOUBLE / 100"
    ),
}


def load_sql_statements(sql_dir: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load the queries under `sql_dir`, keyed by job name and ready to run on the stored tables."""
    files = (
        file
        for file in sorted(sql_dir.rglob("*.sql"))
        if not file.stem.endswith("_views")
    )
    return {file.stem: with_views(file.read_text("utf-8")) for file in files}


def with_views(statement: str) -> str:
    """Prepend the relations that a statement depends on as CTEs, and expand all macros."""
    relations = _load_relations()
    ctes = [
        f"{name} AS (\n{relations[name].strip()}\n)"
        for name in _resolve_dependencies(statement)
    ]
    ctes.append(f"answer AS (\n{statement.strip()}\n)")
    return _expand_macros("WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer")


@cache
def _load_relations() -> dict[str, str]:
    relations = {}
    for file in PACKAGE_DIR.rglob("*.sql"):
        statement, *views = re.split(
            r"^-- view: (\w+)$", file.read_text("utf-8"), flags=re.M
        )
        relations |= (
            dict(zip(views[::2], views[1::2])) if views else {file.stem: statement}
        )
    return relations


def _resolve_dependencies(statement: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in _load_relations():
            dependencies += [*_resolve_dependencies(_load_relations()[name]), name]
    return list(dict.fromkeys(dependencies))


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        template = _SQL_MACROS[match[1]]
        args = match[2].split(", ")
        return _expand_macros(
            re.sub(
                r"#(\d)", lambda placeholder: args[int(placeholder[1]) - 1], template
            )
        )

    return re.sub(r"\$(\w+)\(([\w., ]+)\)", expand_match, sql)
