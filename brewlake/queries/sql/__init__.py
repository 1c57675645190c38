"""What the queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

``<name>.sql`` is one SELECT over the input tables, written for clarity and not for scale. It may
select from other files by their names. ``-- unstated: <columns>`` names result columns that SQL
cannot predict, such as new surrogate keys.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_OMITTED_COLUMNS_PATTERN = re.compile(r"^-- unstated: (.+)$", re.MULTILINE)


@cache
def _read_sql_files() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def has_statement(name: str) -> bool:
    """Whether there is SQL for a query."""
    return name in _read_sql_files()


def get_omitted_columns(name: str) -> list[str]:
    """The result columns that the query's SQL leaves out."""
    return [
        column
        for line in _OMITTED_COLUMNS_PATTERN.findall(_read_sql_files()[name])
        for column in line.split(", ")
    ]


def statement(name: str) -> str:
    """The SQL of a query as one statement, with the files that it selects from as a WITH clause."""
    return with_ctes(f"SELECT * FROM {name}")


def with_ctes(select: str) -> str:
    """A SELECT that names some of the files, with all that it needs as a WITH clause."""
    parts = ",\n".join(
        f"{part} AS (\n{_read_sql_files()[part]})"
        for part in _resolve_dependencies(select)
    )
    return f"WITH {parts}\nSELECT * FROM ({select})"


def _resolve_dependencies(select: str) -> list[str]:
    """The files that a SELECT builds on, each after those that it builds on itself."""
    named = filter(has_statement, _RELATION_PATTERN.findall(select))
    return list(
        dict.fromkeys(
            part
            for name in named
            for part in (*_resolve_dependencies(_read_sql_files()[name]), name)
        )
    )
