"""Brute-force DuckDB reference SQL for the exact corpus queries."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Load the SQL for the named query, which reads from the ``documents`` table."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
