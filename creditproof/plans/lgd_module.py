"""LGD validation module: accuracy overall, by segment, recovery horizon and year, and under recovery haircuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from creditproof.analysis import lgd
from creditproof.operators.rows import union_all
from creditproof.operators.scopes import OVERALL
from creditproof.plans.book import LGD_ROLES, Book
from creditproof.plans.findings import Check, ModuleResult
from creditproof.sources.workspace import materialize_all

# Maps each result table to its overview sheet and row label column.
_SECTIONS = {
    "lgd_accuracy_by_segment": ("By_Segment", "segment"),
    "lgd_backtest_horizon": ("Recovery_Horizon", "recovery_horizon"),
    "lgd_by_year": ("By_Year", "obs_year"),
    "lgd_stress_test": ("Stress_Test", "scenario"),
}

_ACCURACY_CHECK = Check(
    "LGD Accuracy",
    "LGD_Bias",
    "Realized LGD differs from predicted LGD by %2$+.2f percentage points",
    "Re-examine how LGD is estimated and compare it with a challenger model",
)


def assess_lgd(book: Book, details: bool = True) -> ModuleResult:
    """Run the LGD test; ``details`` adds breakdowns. The overview unions them, keyed by ``sheet`` and ``label``."""
    defaults = book.defaults(*LGD_ROLES)
    policy = book.policy
    by = book.by
    breakdowns = {
        "lgd_accuracy_by_segment": lambda: lgd.lgd_by_segment(defaults, by),
        "lgd_backtest_horizon": lambda: lgd.lgd_by_horizon(defaults, by),
        "lgd_by_year": lambda: lgd.lgd_by_year(defaults, by),
    }
    tables = materialize_all(
        book.spark,
        overall=lambda: book.for_every_group(
            lgd.lgd_accuracy(defaults, policy, by), "n_defaults"
        ),
        **(breakdowns if details else {}),
    )
    overall = tables.pop("overall")
    tables["lgd_stress_test"] = lgd.lgd_stress_test(overall, policy, by)

    def build_section(
        df: DataFrame, sheet: str, label_col: str, rag_status: Column | None = None
    ) -> DataFrame:
        return df.select(
            *by,
            lit(sheet).alias("sheet"),
            col(label_col).cast("string").alias("label"),
            *["n_defaults", "avg_months", "predicted_lgd", "realized_lgd", "bias"],
            lit(rag_status).cast("string").alias("rag_status"),
        )

    overview = union_all(
        build_section(
            overall.withColumn("scope", lit(OVERALL)),
            "Overall",
            "scope",
            col("rag_status"),
        ),
        *(build_section(df, *_SECTIONS[name]) for name, df in tables.items()),
    )
    outcomes = _ACCURACY_CHECK.outcomes(
        overall, "bias", 100 * policy.lgd_bias.green, by=by
    )
    return ModuleResult(
        "LGD",
        {**tables, "lgd_accuracy_overall": overall.drop("avg_months")},
        outcomes,
        overview,
    )
