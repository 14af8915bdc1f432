"""Reference SQL implementations of the queries (DuckDB dialect), not optimized for scale.

The statements in ``sql/`` are written independently of the Spark code, and the tests compare their results.
A ``{{name}}`` placeholder inlines another statement; names starting with ``_`` are fragments, not standalone queries.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def statement(name: str) -> str:
    """Return the SQL for the named query or fragment, with placeholders expanded recursively."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )


def load_statements() -> dict[str, str]:
    """Load all reference SQL statements, excluding fragments, keyed by query name."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return {name: statement(name) for name in names if not name.startswith("_")}
