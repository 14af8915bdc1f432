"""Validation settings: the input column mapping and the grading policy."""

from __future__ import annotations

import json
from dataclasses import dataclass
from enum import Enum
from pathlib import Path
from typing import NamedTuple


class Limits(NamedTuple):
    """Inclusive thresholds for the GREEN and AMBER statuses."""

    green: float
    amber: float


class Bounds(NamedTuple):
    """A closed interval."""

    lower: float
    upper: float


class Binning(Enum):
    """How PDs are binned for a stability index."""

    # Bin edges are fixed from the base year, so the index detects shifts in the PD distribution.
    BASE_EDGES = "base_edges"
    # Each year is ranked separately into bins of roughly equal size, so only ties and nulls affect the index.
    INDEPENDENT = "independent"


@dataclass(frozen=True)
class ColumnRoles:
    """Mapping from the library's standard column names (the field names) to input column names.

    Set a role to None if the portfolio has no such column; it is then treated as missing in every row.
    """

    customer_id: str = "customer_id"
    obs_date: str = "obs_date"
    segment: str = "segment"
    predicted_pd: str = "predicted_pd"
    default_12m: str = "default_12m"
    override_flag: str | None = "override_flag"
    pd_post_override: str | None = "pd_post_override"
    predicted_lgd: str = "predicted_lgd"
    realized_lgd: str = "realized_lgd"
    recovery_months: str | None = "recovery_months"
    credit_limit: str = "credit_limit"
    current_drawn: str = "current_drawn"
    predicted_ccf: str = "predicted_ccf"
    ead_at_default: str | None = "ead_at_default"


@dataclass(frozen=True)
class Policy:
    """Thresholds and method parameters. Rates are fractions unless a name ends in ``_pct``."""

    # Data quality
    min_records: int = 1000
    missing_warning_pct: float = 1.0
    missing_fail_pct: float = 5.0
    missing_severe_pct: float = 20.0
    duplicate_fail_pct: float = 1.0
    duplicate_severe_pct: float = 5.0
    outlier_iqr_multiple: float = 3.0
    outlier_warning_pct: float = 2.0
    late_after_days: int = 30
    pd_bounds: Bounds = Bounds(0.0003, 1.0)
    grade_bounds: Bounds = Bounds(1, 10)

    # PD discrimination and calibration
    auc: Limits = Limits(0.70, 0.60)
    min_gini: float = 0.40
    pd_bias: Limits = Limits(0.01, 0.02)
    calibration_slope: Bounds = Bounds(0.8, 1.2)
    calibration_intercept: float = 0.02
    significance: float = 0.05
    n_bins: int = 10
    horizon_days: int = 365
    immaterial_override: Bounds = Bounds(0.95, 1.05)

    # Stability
    psi: Limits = Limits(0.10, 0.25)
    csi: Limits = Limits(0.10, 0.25)
    psi_binning: Binning = Binning.INDEPENDENT
    base_year: int = 2021
    min_base_records: int = 100
    empty_bin_share: float = 0.0001

    # LGD
    lgd_bias: Limits = Limits(0.05, 0.10)
    lgd_mape: float = 0.20
    lgd_reconciliation_tolerance: float = 0.10
    discount_rate: float = 0.05
    recovery_haircuts: tuple[tuple[str, float], ...] = (
        ("Base Case", 0.0),
        ("10% Recovery Haircut", 0.1),
        ("20% Recovery Haircut", 0.2),
        ("30% Severe Haircut", 0.3),
    )

    # EAD and CCF
    ccf_bias: Limits = Limits(0.05, 0.10)
    ccf_bounds: Bounds = Bounds(0.0, 1.5)


DEFAULT_ROLES = ColumnRoles()
DEFAULT_POLICY = Policy()

# Columns used to segment a portfolio for review.
DIMENSIONS = ("segment", "rating_grade", "industry", "region")


def load_settings(path: str | Path) -> tuple[ColumnRoles, Policy]:
    """Load ``{"columns": {...}, "policy": {...}}`` from a JSON file, using defaults for omitted settings.

    Limits and bounds are written as pairs, such as ``"auc": [0.75, 0.65]``. Unknown keys raise
    ``ValueError``, so a typo never makes a run silently fall back to a default.
    """
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    columns = settings.pop("columns", {})
    policy = settings.pop("policy", {})
    unknown_keys = {
        *settings,
        *(columns.keys() - vars(DEFAULT_ROLES)),
        *(policy.keys() - vars(DEFAULT_POLICY)),
    }
    if unknown_keys:
        raise ValueError(
            f"Unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
        )
    overrides = {
        name: _coerce_to_default_type(getattr(DEFAULT_POLICY, name), value)
        for name, value in policy.items()
    }
    return ColumnRoles(**columns), Policy(**overrides)


def _coerce_to_default_type(default: object, value: object) -> object:
    if isinstance(default, (Limits, Bounds)):
        return type(default)(*value)
    if isinstance(default, tuple):
        return tuple(map(tuple, value))
    return type(default)(value)
