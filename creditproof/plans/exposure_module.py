"""EAD/CCF validation module: compares predicted and realized drawdown and exposure."""

from __future__ import annotations

from pyspark.sql.functions import lit

from creditproof.analysis.exposure import CCF_COLUMNS, EAD_COLUMNS, drawdown_accuracy
from creditproof.operators.scopes import OVERALL
from creditproof.plans.book import EXPOSURE_ROLES, Book
from creditproof.plans.findings import Check, ModuleResult
from creditproof.sources.workspace import materialize_all

_ACCURACY_CHECK = Check(
    "CCF Accuracy",
    "CCF_Bias",
    "Realized CCF differs from predicted CCF by %2$+.2f percentage points",
    "Re-examine how drawdown is estimated and compare it with a challenger model",
)


def assess_exposure(book: Book, details: bool = True) -> ModuleResult:
    """Run the CCF and EAD tests. The overview has one OVERALL row; ``details`` adds a SEGMENT row per segment."""
    defaults = book.defaults(*EXPOSURE_ROLES)
    policy = book.policy
    by = book.by
    accuracy = materialize_all(
        book.spark,
        overall=lambda: book.for_every_group(
            drawdown_accuracy(defaults, by, policy), "n_defaults"
        ),
        **(
            {"segments": lambda: drawdown_accuracy(defaults, [*by, "segment"], policy)}
            if details
            else {}
        ),
    )
    overall = accuracy["overall"]
    tables = {
        "ccf_accuracy": overall.select(*by, *CCF_COLUMNS),
        "ead_accuracy": overall.select(*by, *EAD_COLUMNS),
    }
    overview = overall.withColumn("scope", lit(OVERALL))
    if details:
        tables["ccf_by_segment"] = accuracy["segments"].select(
            *by, "segment", *CCF_COLUMNS
        )
        segments = accuracy["segments"].select(lit("SEGMENT").alias("scope"), "*")
        overview = segments.unionByName(overview, allowMissingColumns=True)
    outcomes = _ACCURACY_CHECK.outcomes(
        overall, "bias", 100 * policy.ccf_bias.green, by=by
    )
    return ModuleResult("EAD_CCF", tables, outcomes, overview)
