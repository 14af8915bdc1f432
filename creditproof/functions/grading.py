"""Red/amber/green (RAG) statuses and finding severities. A null metric has a null status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, when

from creditproof.config import Limits

GREEN, AMBER, RED = "GREEN", "AMBER", "RED"
PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"

# Finding severity levels.
CRITICAL, HIGH, MEDIUM, LOW = 1, 2, 3, 4


def rag_at_least(value: Column, green: Column | float, amber: Column | float) -> Column:
    """Return the RAG status of a higher-is-better metric, such as AUC."""
    return (
        when(value >= green, GREEN)
        .when(value >= amber, AMBER)
        .when(value.isNotNull(), RED)
    )


def rag_at_most(value: Column, green: Column | float, amber: Column | float) -> Column:
    """Return the RAG status of a lower-is-better metric, such as a stability index."""
    return (
        when(value <= green, GREEN)
        .when(value <= amber, AMBER)
        .when(value.isNotNull(), RED)
    )


def rag_of_bias(bias_pct: Column | str, limits: Limits) -> Column:
    """Return the RAG status of the absolute bias. ``bias_pct`` is in percentage points; ``limits`` are fractions."""
    return rag_at_most(F.abs(bias_pct), 100 * limits.green, 100 * limits.amber)


def rag_to_severity(rag_status: Column) -> Column:
    """Map a RAG status to a finding severity, or null if the status does not raise a finding."""
    return when(rag_status == RED, HIGH).when(rag_status == AMBER, MEDIUM)


def worst_rag(rag_status: Column) -> Column:
    """Aggregate a group to its worst RAG status, or GREEN if the group is empty."""
    return (
        when(bool_or(rag_status == RED), RED)
        .when(bool_or(rag_status == AMBER), AMBER)
        .otherwise(GREEN)
    )


def alert_level(severity: Column) -> Column:
    """Map a finding severity to an alert level: ERROR, WARNING or NOTE."""
    return (
        when(severity <= HIGH, "ERROR")
        .when(severity == MEDIUM, "WARNING")
        .otherwise("NOTE")
    )
