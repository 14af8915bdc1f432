WITH snapshots AS (
    SELECT segment, date_trunc('month', obs_date)::DATE AS obs_month, predicted_pd, default_12m
    FROM raw_portfolio
    WHERE isfinite(predicted_pd) AND default_12m IN (0, 1)
), windows AS (
    SELECT w.segment, w.obs_month, predicted_pd, default_12m, (rank() OVER by_pd + count(*) OVER by_pd) / 2 AS midrank
    FROM (SELECT DISTINCT segment, obs_month FROM snapshots) w
    JOIN snapshots s ON s.segment = w.segment AND date_diff('month', s.obs_month, w.obs_month) BETWEEN 0 AND 11
    WINDOW by_pd AS (PARTITION BY w.segment, w.obs_month ORDER BY predicted_pd)
)
SELECT segment, obs_month, count(*) AS n_obs, sum(default_12m)::BIGINT AS n_defaults,
    {{_auc}} AS auc, {{_auc_status}} AS auc_status,
    100 * (avg(default_12m) - avg(predicted_pd)) AS bias_pct, {{_pd_bias_status}} AS bias_status
FROM windows
GROUP BY segment, obs_month
