WITH snapshots AS (
    SELECT *, if(default_12m = 1, realized_lgd, NULL) AS loss, 100 * avg(loss) OVER (PARTITION BY segment) AS long_run
    FROM {{_portfolio}}
    WHERE segment IS NOT NULL AND obs_date IS NOT NULL AND default_12m IN (0, 1)
)
SELECT segment, obs_year AS downturn_year, 100 * avg(default_12m) AS default_rate_pct,
    100 * avg(loss) AS downturn_lgd, 100 * avg(predicted_lgd) FILTER (loss IS NOT NULL) AS model_lgd,
    any_value(long_run) AS long_run_lgd, model_lgd >= downturn_lgd AS covered
FROM snapshots
GROUP BY segment, obs_year
HAVING count(*) >= 100
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY default_rate_pct DESC, obs_year) = 1
