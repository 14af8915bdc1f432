"""The portfolio under validation and its cached summaries, shared across validation modules."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when, year

from creditproof.analysis.calibration import default_flag_sums
from creditproof.analysis.outliers import QUARTILES
from creditproof.analysis.populations import is_default
from creditproof.analysis.stability import is_in_or_after_year
from creditproof.config import DEFAULT_POLICY, DEFAULT_ROLES, ColumnRoles, Policy
from creditproof.operators import ranking
from creditproof.operators.joins import lookup_join
from creditproof.sources.workspace import materialize

LGD_ROLES = (
    "obs_date",
    "default_12m",
    "predicted_lgd",
    "realized_lgd",
    "recovery_months",
)
EXPOSURE_ROLES = (
    "default_12m",
    "credit_limit",
    "current_drawn",
    "predicted_ccf",
    "ead_at_default",
)


class Book:
    """A portfolio ``table`` with its column ``roles`` and grading ``policy``.

    Duplicates are counted on ``key``, which defaults to customer and date. If ``by`` is given, each group is
    validated as a separate portfolio, with all groups sharing the same scans. Each summary is computed lazily
    by the first module that requests it; concurrent callers block until it is cached.
    """

    def __init__(
        self,
        table: DataFrame,
        roles: ColumnRoles = DEFAULT_ROLES,
        policy: Policy = DEFAULT_POLICY,
        key: Sequence[str] | None = None,
        by: Sequence[str] = (),
    ) -> None:
        self.table = table
        self.roles = roles
        self.policy = policy
        self.by = list(by)
        self.key = list(key or (roles.customer_id, roles.obs_date))
        self.spark = table.sparkSession
        self._summaries: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    def rows(self, *required_roles: str) -> DataFrame:
        """Select the grouping columns, the segment as a string and the ``required_roles``, under standard names."""
        missing = [
            f"{getattr(self.roles, role)} (as {role})"
            for role in ("segment", *required_roles)
            if self._lacks(role)
        ]
        if missing:
            raise ValueError(f"The input lacks the columns {', '.join(missing)}")
        return self._select("segment", *required_roles).withColumn(
            "segment", col("segment").cast("string")
        )

    def defaults(self, *required_roles: str) -> DataFrame:
        """Return the defaulted :meth:`rows`. This small subset is cached because the loss modules read it often."""
        columns = self.rows(*required_roles).columns
        segment = col("segment").cast("string")
        losses = self._select("segment", *LGD_ROLES, *EXPOSURE_ROLES).withColumn(
            "segment", segment
        )
        return self._summary("defaults", lambda: losses.filter(is_default())).select(
            *columns
        )

    def pd_runs(self) -> DataFrame:
        """Return the sorted runs of predicted PDs, granular enough for exact rank groups and quartiles.

        Runs are built for each ``obs_year`` from the base year onward, and for all rows under a null ``obs_year``.
        """

        def build_runs() -> DataFrame:
            all_years = lit(None).cast("int")
            years = when(
                is_in_or_after_year(self.policy.base_year),
                array(all_years, year("obs_date")),
            )
            df = self._select("obs_date", "predicted_pd", "default_12m")
            exploded = df.withColumn(
                "obs_year", explode(years.otherwise(array(all_years)))
            )
            should_expand = ranking.spans_rank_groups(
                self.policy.n_bins
            ) | ranking.contains_quantiles(QUARTILES)
            return ranking.build_sorted_runs(
                exploded,
                "predicted_pd",
                should_expand,
                [*self.by, "obs_year"],
                default_flag_sums(),
            )

        return self._summary("pd_runs", build_runs)

    def for_every_group(self, result: DataFrame, count_col: str) -> DataFrame:
        """Add a row for each group missing from a per-group result, with ``count_col`` 0 and other metrics null."""
        if not self.by:
            return result
        groups = self._summary("groups", lambda: self.table.select(*self.by).distinct())
        return lookup_join(groups, materialize(result), self.by, "left").fillna(
            0, [count_col]
        )

    def _summary(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._summaries:
                self._summaries[name] = materialize(build())
            return self._summaries[name]

    def _lacks(self, role: str) -> bool:
        return getattr(self.roles, role) not in (None, *self.table.columns)

    def _select(self, *roles: str) -> DataFrame:
        """Select columns by role, using null for unmapped roles and for missing columns only skipped modules need."""
        role_to_column = {role: getattr(self.roles, role) for role in roles}
        null_double = lit(None).cast("double")
        available_cols = {
            name: col(name)
            for name in self.table.columns
            if name in role_to_column.values()
        }
        columns = [
            available_cols.get(name, null_double).alias(role)
            for role, name in role_to_column.items()
        ]
        return self.table.select(*self.by, *columns)
