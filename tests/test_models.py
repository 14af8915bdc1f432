"""Challenger models beat simple benchmarks out of time, and injected population shifts are detected."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from creditproof.analysis.exposure import drawdowns
from creditproof.models import scorecard
from creditproof.models.challengers import challenge_ccf, challenge_lgd, challenge_pd
from creditproof.models.scorecard import train_scorecard
from creditproof.models.shift import explain_shift
from creditproof.sources.tables import read_portfolio
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import create_portfolio_df

CUTOFF = date(2023, 1, 1)
# Model -> (challenger function, upper bound on its predictions, SQL for the expected records and outcomes).
CHALLENGERS = {
    "pd": (challenge_pd, 1, "default_12m FROM raw_portfolio WHERE true"),
    "lgd": (
        challenge_lgd,
        1,
        """if(isfinite(realized_lgd), realized_lgd, NULL)
        FROM raw_portfolio WHERE default_12m = 1 AND isfinite(predicted_lgd)""",
    ),
    "ccf": (
        challenge_ccf,
        1.5,
        """if(isfinite(ead_at_default), least(greatest((ead_at_default - current_drawn) / undrawn, 0), 1.5), NULL)
        FROM (SELECT *, credit_limit - current_drawn AS undrawn FROM raw_portfolio)
        WHERE default_12m = 1 AND isfinite(predicted_ccf) AND isfinite(undrawn) AND undrawn > 0""",
    ),
}


@pytest.mark.parametrize("model", CHALLENGERS)
def test_every_holdout_record_is_scored_once_within_bounds(spark, data_dir, model):
    challenger, upper_bound, outcomes_sql = CHALLENGERS[model]
    scored_rows = challenger(read_portfolio(spark, data_dir), CUTOFF).collect()
    _, expected = run_sql(
        data_dir,
        f"SELECT DISTINCT record_id, {outcomes_sql} AND obs_date >= '{CUTOFF}'",
    )
    assert_same_rows([row[:2] for row in scored_rows], expected)
    assert all(
        0 < row[2] < 1 if model == "pd" else 0 <= row[2] <= upper_bound
        for row in scored_rows
    )


@pytest.mark.parametrize("model", CHALLENGERS)
def test_predictions_ignore_holdout_labels_duplicates_and_row_order(
    spark, awkward_dir, model
):
    challenger = CHALLENGERS[model][0]
    portfolio_df = read_portfolio(spark, awkward_dir)
    label_cols = (
        ["default_12m"] if model == "pd" else ["realized_lgd", "ead_at_default"]
    )
    masked_df = portfolio_df.withColumns(
        {name: when(col("obs_date") < CUTOFF, col(name)) for name in label_cols}
    )
    expected, actual = (
        challenger(df, CUTOFF).collect()
        for df in (portfolio_df, masked_df.union(masked_df).repartition(5))
    )
    assert {row[0]: row[2] for row in expected} == {row[0]: row[2] for row in actual}


def split(df, scored_df):
    records = df.toPandas().drop_duplicates("record_id").dropna(subset="obs_date")
    records = records.fillna({"segment": "?", "rating_grade": -1})
    return records[records.obs_date < CUTOFF], records.merge(
        scored_df.toPandas().iloc[:, [0, 2]]
    )


def test_pd_challenger_auc_beats_segment_and_grade_default_rates(spark, sample_dir):
    df = read_portfolio(spark, sample_dir)
    train, holdout = split(df.where("default_12m IN (0, 1)"), challenge_pd(df, CUTOFF))
    default_rates = (
        train.groupby(["segment", "rating_grade"])
        .default_12m.mean()
        .rename("benchmark")
        .reset_index()
    )
    holdout = holdout.merge(default_rates, how="left").fillna(
        {"benchmark": train.default_12m.mean()}
    )
    assert brute_force.auc(
        holdout.challenger_pd, holdout.default_12m
    ) > brute_force.auc(holdout.benchmark, holdout.default_12m)
    assert 0.5 < holdout.challenger_pd.mean() / train.default_12m.mean() < 2


@pytest.mark.parametrize("model", ["lgd", "ccf"])
def test_challenger_mse_beats_per_segment_bias_correction(spark, large_dir, model):
    defaults_df = read_portfolio(spark, large_dir).where("default_12m = 1")
    df = drawdowns(defaults_df) if model == "ccf" else defaults_df
    df = df.withColumn("error", col(f"realized_{model}") - col(f"predicted_{model}"))
    train, holdout = split(df, CHALLENGERS[model][0](defaults_df, CUTOFF))
    benchmark_error = holdout.error - holdout.segment.map(
        train.groupby("segment").error.mean()
    ).fillna(0)
    challenger_error = holdout[f"realized_{model}"] - holdout[f"challenger_{model}"]
    assert (challenger_error**2).mean() < (benchmark_error**2).mean()


def test_challengers_without_training_data_still_score(spark):
    df = create_portfolio_df(
        spark, obs_date=CUTOFF, default_12m=1, predicted_lgd=[0.4, 1.7]
    )
    assert sorted(
        row.challenger_lgd for row in challenge_lgd(df, CUTOFF).collect()
    ) == [0.4, 1.0]
    assert [row.challenger_pd for row in challenge_pd(df, CUTOFF).collect()] == [
        0.5,
        0.5,
    ]


def test_scorecard_shrinkage_depends_on_level_sample_size(spark):
    labels_by_level = {
        "up": [5.0, 9.0] * 500,
        "down": [-3.0, 1.0] * 500,
        "rarely up": [7.0],
        "rarely down": [-1.0],
    }
    train = (
        pd.Series(labels_by_level, name="label")
        .explode()
        .astype(float)
        .rename_axis("level")
        .reset_index()
    )
    model = train_scorecard(
        spark.createDataFrame(train.reset_index(names="record_id")), [], [["level"]]
    )
    scores = dict(
        model.score(
            spark.createDataFrame(zip([*labels_by_level, "unseen"]), ["level"])
        ).collect()
    )
    # Noise variance is 4 and variance between the two large levels is 32, so a single row has credibility weight 8/9.
    expected = {
        "up": 7,
        "down": -1,
        "rarely up": 3 + 32 / 9,
        "rarely down": 3 - 32 / 9,
        "unseen": 3,
    }
    assert scores == pytest.approx(expected, abs=0.1)


def test_scorecard_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(scorecard, "_MOST_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        challenge_pd(read_portfolio(spark, awkward_dir), CUTOFF)


@pytest.mark.parametrize(
    "risk",
    ["{grade}", "if(u < 0.2, 11 - {grade}, {grade})"],
    ids=["alike", "one reversed"],
)
def test_pd_challenger_matches_benchmark_with_few_features_and_many_rows(spark, risk):
    grade_sql = "(1 + floor(10 * v))"
    default_flag_sql = f"int(w < 0.01 * {risk.format(grade=grade_sql)})"
    features = {
        "segment": "string(floor(5 * u))",
        "rating_grade": grade_sql,
        "predicted_pd": "double(NULL)",
    }
    df = create_two_period_portfolio(
        spark, 160_000, default_12m=default_flag_sql, **features
    )
    train, holdout = split(df, challenge_pd(df, CUTOFF))
    holdout = holdout.merge(
        train.groupby(["segment", "rating_grade"])
        .default_12m.mean()
        .rename("rate")
        .reset_index()
    )
    mean_ranks = (
        holdout[["challenger_pd", "rate"]].rank()[holdout.default_12m == 1].mean()
    )
    assert (mean_ranks.challenger_pd - mean_ranks.rate) / (
        holdout.default_12m == 0
    ).sum() > -0.005
    assert holdout.challenger_pd.mean() == pytest.approx(
        train.default_12m.mean(), rel=0.05
    )


@pytest.mark.parametrize(
    ("model", "n_rows", "noise"),
    [("lgd", 80_000, 0.4), ("ccf", 80_000, 0.4), ("lgd", 4_000, 0.03)],
)
def test_challenger_corrects_each_of_120_segments(spark, model, n_rows, noise):
    # Half of the segment names differ from another only by case.
    segment_sql = "concat(if(w < 0.5, 's', 'S'), floor(60 * u))"
    outcome_sql = f"if(w < 0.5, 0.4, 0.6) + {noise} * (v - 0.5)"
    ccf_cols = {
        "credit_limit": "1D",
        "current_drawn": "0D",
        "predicted_ccf": "0.5D",
        "ead_at_default": outcome_sql,
    }
    lgd_cols = {"predicted_lgd": "0.5D", "realized_lgd": outcome_sql}
    df = create_two_period_portfolio(
        spark, n_rows, segment=segment_sql, default_12m="1", **lgd_cols, **ccf_cols
    )
    train, holdout = split(df, CHALLENGERS[model][0](df, CUTOFF))
    benchmark_error = holdout.realized_lgd - holdout.segment.map(
        train.groupby("segment").realized_lgd.mean()
    )
    assert (
        (holdout.realized_lgd - holdout[f"challenger_{model}"]) ** 2
    ).mean() < 1.02**2 * (benchmark_error**2).mean()


def create_two_period_portfolio(spark, n_rows=40_000, **columns):
    """Create snapshots, half in the base year. SQL in ``columns`` may use ``later`` and uniform variates u, v, w."""
    uniform_cols = {
        name: pmod(xxhash64("id", lit(name)), lit(10**6)) / 10**6
        for name in ("u", "v", "w")
    }
    df = spark.range(n_rows).withColumns(
        uniform_cols | {"later": col("id") % 2 == 1, "facility_id": col("id")}
    )
    null_cols = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in create_portfolio_df(spark, region=[]).dtypes
    }
    base_cols = {
        "obs_date": "make_date(if(later, 2023, 2021), 6, 1)",
        "predicted_pd": "w",
    }
    base_cols |= {"facility_id": "id", "record_id": "id"}
    return df.withColumns(
        {name: expr(sql) for name, sql in (null_cols | base_cols | columns).items()}
    )


def test_shifted_characteristic_ranks_first(spark):
    df = create_two_period_portfolio(
        spark,
        region="CASE WHEN u < if(later, 0.5, 0.2) THEN 'A' WHEN v < 0.5 THEN 'B' ELSE 'C' END",
    )
    first, second, *_ = explain_shift(df).orderBy("rank").collect()
    assert (first.characteristics, first.kind, first.largest_change) == (
        "region",
        "CHARACTERISTIC",
        "A",
    )
    assert (first.base_share, first.later_share, first.holdout_auc) == pytest.approx(
        (0.2, 0.5, 0.65), abs=0.02
    )
    assert second.importance < first.importance / 50


def test_detects_shift_in_rare_levels_of_high_cardinality_characteristic(spark):
    industry_sql = "if(u < 0.8, concat('LARGE ', floor(31 * v)), concat(if(later, 'NEW ', 'OLD '), floor(10 * v)))"
    first = (
        explain_shift(create_two_period_portfolio(spark, industry=industry_sql))
        .orderBy("rank")
        .first()
    )
    assert first.characteristics == "industry" and first.importance > 0.15


def test_detects_interaction_only_shift(spark):
    df = create_two_period_portfolio(
        spark,
        segment="if(u < 0.5, 'A', 'B')",
        region="if(if(later, u, v) < 0.5, 'N', 'S')",
    )
    first, second, *_ = explain_shift(df).orderBy("rank").collect()
    assert (first.characteristics, first.kind) == ("segment x region", "INTERACTION")
    assert first.importance == pytest.approx(0.311, abs=0.02)
    assert second.importance < 0.001


def test_shift_analysis_lists_every_term_or_none(spark, awkward_dir):
    df = read_portfolio(spark, awkward_dir)
    assert sorted(row["rank"] for row in explain_shift(df).collect()) == list(
        range(1, 11 + 55 + 1)
    )
    assert explain_shift(df.where("year(obs_date) > 2021")).isEmpty()
