"""Back-testing of credit-risk models (PD, LGD and EAD/CCF) on Apache Spark."""

from creditproof.config import ColumnRoles, Limits, Policy

__all__ = ["ColumnRoles", "Limits", "Policy"]
