"""Reference SQL definitions of the queries, used to verify their results with DuckDB.

A statement references the input tables by name. Its header comments may contain these directives:

``-- uses: a, b``
    exposes the results of statements ``a`` and ``b`` as CTEs with the same names;
``-- replaces: table=a``
    substitutes the result of ``a`` for ``table`` in the statement and all of its dependencies.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _parse_header(name: str, directive: str) -> list[str]:
    return (
        " ".join(
            re.findall(rf"^-- {directive}:(.*)", _load_sql_files()[name], re.MULTILINE)
        )
        .replace(",", " ")
        .split()
    )


def _parse_replacements(name: str) -> dict[str, str]:
    return dict(entry.split("=") for entry in _parse_header(name, "replaces"))


def _resolve_dependencies(
    names: Iterable[str], already_defined: Collection[str] = ()
) -> list[str]:
    ordered = []
    for name in names:
        if name not in already_defined:
            ordered += [
                *_resolve_dependencies(
                    _parse_replacements(name).values() or _parse_header(name, "uses"),
                    already_defined,
                ),
                name,
            ]
    return list(dict.fromkeys(ordered))


def _build_cte(name: str) -> str:
    sql = _load_sql_files()[name]
    replacements = _parse_replacements(name)
    if replacements:
        nested_ctes = [
            f"{table} AS (SELECT * FROM {source})"
            for table, source in replacements.items()
        ]
        nested_ctes += map(
            _build_cte, _resolve_dependencies(_parse_header(name, "uses"), replacements)
        )
        sql = "WITH " + ",\n".join(nested_ctes) + f"\nSELECT * FROM (\n{sql})"
    return f"{name} AS MATERIALIZED (\n{sql})"


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query `name`, with its dependencies as CTEs."""
    return (
        "WITH "
        + ",\n".join(map(_build_cte, _resolve_dependencies([name])))
        + f"\nSELECT * FROM {name}"
    )
