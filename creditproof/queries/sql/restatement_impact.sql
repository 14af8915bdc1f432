WITH states AS (
    SELECT 'BEFORE' AS state, obs_year, predicted_pd, default_12m FROM {{_current_snapshots}}
    UNION ALL
    SELECT 'AFTER', year(obs_date)::INT, predicted_pd, default_12m FROM {{portfolio_corrections_merge}}
), ranked AS (
    SELECT *, (rank() OVER by_pd + count(*) OVER by_pd) / 2 AS midrank
    FROM states
    WHERE predicted_pd IS NOT NULL AND default_12m IN (0, 1)
    WINDOW by_pd AS (PARTITION BY state, obs_year ORDER BY predicted_pd)
), biases AS (
    SELECT state, obs_year, count(*) AS n_obs, 100 * (avg(default_12m) - avg(predicted_pd)) AS bias_pct
    FROM states
    GROUP BY ALL
)
SELECT state, obs_year, n_obs, auc, bias_pct, {{_pd_bias_status}} AS rag_status
FROM biases LEFT JOIN (SELECT state, obs_year, {{_auc}} AS auc FROM ranked GROUP BY ALL) USING (state, obs_year)
