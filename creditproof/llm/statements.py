"""Reference SQL (DuckDB dialect) defining the results of selected corpus queries. Not optimized for scale."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Load the SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
