"""Univariate logistic regression, fitted for any number of groups at once.

Each group is first fitted on a fine-grained histogram of its rows. Newton steps over the full data then
remove the binning error, which normally takes one pass. The coefficients stay in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    first,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from creditproof.functions.numeric import finite_or_null, sigmoid
from creditproof.operators.joins import lookup_join
from creditproof.operators.kernels import fit_logistic_to_histogram
from creditproof.operators.ranges import log_scale_range
from creditproof.sources.workspace import materialize

_CELLS_PER_DOUBLING = 128
_MAX_PASSES = 40
# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
_CONVERGENCE_TOLERANCE = 1e-5


def fit_logistic(
    df: DataFrame, x: Column, y: Column, by: Sequence[str], fit_slope: bool = True
) -> DataFrame:
    """Fit a maximum-likelihood logistic regression of 0/1 ``y`` on finite ``x`` for each group.

    Groups without a finite maximum are omitted; all others get ``intercept``, ``slope`` and ``log_likelihood``.
    Raises ``ArithmeticError`` if a fit does not converge. If ``fit_slope`` is false, the slope is fixed at 1.
    """
    points = df.select(*by, x.alias("x"), y.alias("y"))
    fits = materialize(_initialize_fits(points, by, fit_slope))
    for _ in range(_MAX_PASSES):
        unconverged = fits.filter("NOT done")
        fits = materialize(
            fits.filter("done").unionByName(
                _newton_pass(points, unconverged, by, fit_slope)
            )
        )
        if fits.filter("NOT done").isEmpty():
            intercept = col("level") - col("slope") * col("centre")
            return fits.select(
                *by,
                intercept.alias("intercept"),
                "slope",
                col("best").alias("log_likelihood"),
            )
    raise ArithmeticError(
        f"The logistic fit of {fits.filter('NOT done').select(*by).first()} did not converge"
    )


def _initialize_fits(
    points: DataFrame, by: Sequence[str], fit_slope: bool
) -> DataFrame:
    """Fit ``level + slope * (x - centre)`` to each group's histogram and initialize the solver state."""

    def fit_group(bins: pa.Table) -> pa.Table:
        fit = pa.array(
            [fit_logistic_to_histogram(bins, fit_slope)], pa.list_(pa.float64())
        )
        return bins.select(list(by)).slice(0, 1).append_column("fit", fit)

    histogram = points.groupBy(
        *by, "y", log_scale_range(col("x"), _CELLS_PER_DOUBLING).alias("cell")
    ).agg(
        count("*").alias("n"),
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
        F.sum("x").alias("x_sum"),
    )
    fitted = histogram.groupBy(*by).applyInArrow(
        fit_group, f"{points.select(*by).schema.toDDL()}, fit array<double>"
    )
    param_cols = {
        name: col("fit")[i]
        for i, name in enumerate(["centre", "scale", "level", "slope"])
    }
    null_double = lit(None).cast("double")
    initial_state = {
        "level_step": null_double,
        "slope_step": null_double,
        "best": null_double,
        "done": lit(False),
    }
    return (
        fitted.dropna(subset="fit").withColumns(param_cols | initial_state).drop("fit")
    )


def _newton_pass(
    points: DataFrame, fits: DataFrame, by: Sequence[str], fit_slope: bool
) -> DataFrame:
    """Take a Newton step, or backtrack by half of the previous step if it lowered the likelihood."""
    g0, g1, h00, h01, h11 = map(col, ["g0", "g1", "h00", "h01", "h11"])
    slope_step = (
        try_divide(h00 * g1 - h01 * g0, h00 * h11 - h01 * h01)
        if fit_slope
        else lit(0.0)
    )
    level_step = try_divide(g0 - h01 * slope_step, h00)
    step_size = finite_or_null(
        F.abs(level_step) + F.abs(slope_step) * sqrt(try_divide(h11, h00))
    )
    overshot = (col("likelihood") < col("best") * (1 + 1e-10)).eqNullSafe(True)

    def update_coefficient(name: str, newton_step: Column) -> list[Column]:
        step = when(overshot, col(f"{name}_step") / 2).otherwise(newton_step)
        return [
            (col(name) + when(overshot, -step).otherwise(step)).alias(name),
            step.alias(f"{name}_step"),
        ]

    return _compute_derivatives(points, fits, by).select(
        *by,
        "centre",
        "scale",
        *update_coefficient("level", level_step),
        *update_coefficient("slope", slope_step / col("scale")),
        greatest("best", "likelihood").alias("best"),
        (~overshot & (step_size < _CONVERGENCE_TOLERANCE).eqNullSafe(True)).alias(
            "done"
        ),
    )


def _compute_derivatives(
    points: DataFrame, fits: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the log-likelihood, gradient ``g`` and negative Hessian ``h`` over each group's rows to its fit.

    Offsets are in units of the fit's ``scale``. They are weighted before scaling, as extreme outliers have zero weight.
    """
    offset = col("x") - col("centre")
    scale = col("scale")
    sign = 2 * col("y") - 1
    scored = (
        lookup_join(points, fits, by)
        .withColumn("margin", sign * (col("level") + col("slope") * offset))
        .withColumn("miss", sigmoid(-col("margin")))
    )
    margin = col("margin")
    error_prob = col("miss")
    residual = sign * error_prob
    curvature = error_prob * (1 - error_prob)
    return scored.groupBy(*by).agg(
        *(first(name).alias(name) for name in fits.columns if name not in by),
        F.sum(least(margin, lit(0.0)) - log1p(exp(-F.abs(margin)))).alias("likelihood"),
        F.sum(residual).alias("g0"),
        F.sum(residual * offset / scale).alias("g1"),
        F.sum(curvature).alias("h00"),
        F.sum(curvature * offset / scale).alias("h01"),
        F.sum(curvature * offset / scale * offset / scale).alias("h11"),
    )
