"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that depend on a ``policy`` or a date
accept them as optional arguments. Queries that write tables also take ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. For other inputs, call the underlying functions in
:mod:`creditproof.analysis` and :mod:`creditproof.plans` directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from creditproof.queries import (
    drift,
    governance,
    losses,
    monitoring,
    pd_tests,
    preparation,
    quality,
    runs,
)

_QUERY_MODULES = (
    runs,
    preparation,
    quality,
    pd_tests,
    drift,
    losses,
    governance,
    monitoring,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
