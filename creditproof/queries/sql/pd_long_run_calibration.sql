WITH years AS (
    SELECT rating_grade, grade_pd, obs_year, count(*) AS n, avg(default_12m) AS rate
    FROM {{_portfolio}} JOIN master_scale USING (rating_grade)
    WHERE default_12m IN (0, 1) AND obs_year IS NOT NULL
    GROUP BY ALL
)
SELECT rating_grade, grade_pd, sum(n)::BIGINT AS n_obs, count(*) AS n_years,
    count(*) FILTER (rate > grade_pd) AS n_years_above,
    min(rate) AS lowest_dr, avg(rate) AS long_run_dr, max(rate) AS highest_dr, grade_pd >= long_run_dr AS covered
FROM years
GROUP BY rating_grade, grade_pd
