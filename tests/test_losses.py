"""Check loss analyses against hand-computed and brute-force results."""

import math
import statistics
from collections import defaultdict
from datetime import date

from creditproof.analysis.workout import resolution_curve
from creditproof.queries import losses
from creditproof.queries.statements import statement
from tests.compare import assert_same_rows, run_sql
from tests.tables import create_dataframe


def test_resolution_curve_censors_open_workouts(spark):
    workouts = [
        (date(2024, 1, 31), date(2024, 2, 1), "CURED"),
        (date(2024, 4, 5), date(2024, 7, 1), "CURED"),
        (date(2024, 1, 5), date(2024, 4, 5), " settled"),
        (date(2024, 1, 5), None, None),
        (date(2024, 7, 1), None, None),
        (None, date(2024, 3, 1), "CURED"),
    ]
    cases = [
        {"default_id": i, "default_date": start, "closed_date": end, "outcome": outcome}
        for i, (start, end, outcome) in enumerate(workouts)
    ]
    curve_df = resolution_curve(
        create_dataframe(spark, "default_register", cases * 2), as_of=date(2024, 6, 30)
    )
    expected = [
        (1, 4, 1, 0.75, 0.25, 0.0, 0.0),
        (2, 3, 0, 0.75, 0.25, 0.0, 0.0),
        (3, 2, 1, 0.375, 0.25, 0.375, 0.0),
        (5, 1, 0, 0.375, 0.25, 0.375, 0.0),
    ]
    assert_same_rows(curve_df.collect(), expected)


def test_bias_significance_uses_mean_error_per_facility(spark, data_dir):
    sql = f"""
        SELECT 'LGD', segment, facility_id, realized_lgd - predicted_lgd AS error
        FROM ({statement("_portfolio")}) WHERE default_12m = 1 AND error IS NOT NULL
        UNION ALL
        SELECT 'CCF', segment, facility_id, realized_ccf - predicted_ccf AS error
        FROM ({statement("_drawdowns")}) WHERE error IS NOT NULL
    """
    errors_by_group = defaultdict(lambda: defaultdict(list))
    for parameter, segment, facility_id, error in run_sql(data_dir, sql)[1]:
        for scope in {segment, "OVERALL"} - {None}:
            errors_by_group[parameter, scope][facility_id].append(100 * error)
    expected = [
        (*group, *z_test(list(map(statistics.mean, errors.values()))))
        for group, errors in errors_by_group.items()
    ]
    assert_same_rows(losses.loss_bias_significance(spark, data_dir).collect(), expected)


def z_test(errors):
    sample_size = len(errors)
    mean = statistics.mean(errors)
    std_error = (
        statistics.stdev(errors) / math.sqrt(sample_size) if sample_size > 1 else None
    )
    if not std_error:
        return sample_size, mean, std_error, None, None, None
    p_value = statistics.NormalDist().cdf(-mean / std_error)
    return sample_size, mean, std_error, mean / std_error, p_value, p_value < 0.05
