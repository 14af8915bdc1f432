WITH grades AS (
    SELECT obs_year, rating_grade, count(*) AS n_obs, sum(default_12m)::BIGINT AS n_defaults,
        n_defaults / n_obs AS observed_dr, grade_pd,
        count(*) FILTER (predicted_pd < pd_lower OR predicted_pd > pd_upper) AS n_outside_band
    FROM {{_portfolio}} JOIN master_scale USING (rating_grade)
    WHERE obs_year IS NOT NULL AND default_12m IN (0, 1)
    GROUP BY obs_year, rating_grade, grade_pd
), tails AS (
    SELECT obs_year, rating_grade, sum(exp(
        lgamma(n_obs + 1) - lgamma(k + 1) - lgamma(n_obs - k + 1) + k * ln(grade_pd) + (n_obs - k) * ln(1 - grade_pd)
    )) AS tail
    FROM (SELECT *, unnest(generate_series(n_defaults, n_obs)) AS k FROM grades WHERE grade_pd > 0 AND grade_pd < 1)
    GROUP BY ALL
)
SELECT grades.*, if(tail < 1e-12, 0, tail) AS p_value, p_value < 0.05 AS underestimated,
    coalesce(observed_dr < lag(observed_dr) OVER (PARTITION BY obs_year ORDER BY rating_grade), false) AS rank_inversion
FROM grades LEFT JOIN tails USING (obs_year, rating_grade)
