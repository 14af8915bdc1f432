"""Dates of the current validation cycle, used as defaults by the predefined queries."""

from datetime import date

VALIDATION_DATE = date(2026, 6, 30)
# Start date of the validation base (inclusive).
BASE_START = date(2020, 1, 1)
# Challenger models train on snapshots before this date and score those on or after it.
CHALLENGER_CUTOFF = date(2023, 1, 1)
