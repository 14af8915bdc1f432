-- Rows from the base year on, binned on the base year's decile edges.
WITH base AS (
    SELECT predicted_pd, floor(5 * (rank() OVER by_pd + count(*) OVER by_pd) / (count(*) OVER () + 1)) AS decile
    FROM {{_portfolio}}
    WHERE obs_year = 2021 AND predicted_pd IS NOT NULL
    WINDOW by_pd AS (ORDER BY predicted_pd)
), edges AS (
    SELECT max(predicted_pd) AS edge FROM base WHERE decile < 9 GROUP BY decile
)
SELECT obs_year, obs_date,
    if(predicted_pd IS NULL, NULL, (SELECT count(*) FROM edges WHERE edge < predicted_pd))::INT AS score_bin
FROM {{_portfolio}}
WHERE obs_year >= 2021 AND {{_has_base}}
