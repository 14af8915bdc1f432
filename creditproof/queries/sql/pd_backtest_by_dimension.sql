WITH long AS (
    SELECT predicted_pd, default_12m,
        unnest(['segment', 'rating_grade', 'industry', 'region']) AS dimension,
        unnest([segment, rating_grade::VARCHAR, industry, region]) AS dimension_value
    FROM {{_portfolio}}
), ranked AS (
    SELECT *, (rank() OVER by_pd + count(*) OVER by_pd) / 2 AS midrank
    FROM long
    WHERE predicted_pd IS NOT NULL AND default_12m IN (0, 1)
    WINDOW by_pd AS (PARTITION BY dimension, dimension_value ORDER BY predicted_pd)
), aucs AS (
    SELECT dimension, dimension_value, {{_auc}} AS auc FROM ranked GROUP BY ALL
), biases AS (
    SELECT dimension, dimension_value, count(*) AS n_obs, sum(default_12m)::BIGINT AS n_defaults,
        100 * (avg(default_12m) - avg(predicted_pd)) AS bias_pct
    FROM long
    WHERE dimension_value IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, dimension_value, n_obs, n_defaults, auc, 2 * auc - 1 AS gini, {{_auc_status}} AS auc_status,
    auc_status = 'GREEN' AS gini_acceptable, bias_pct, {{_pd_bias_status}} AS bias_status
FROM biases LEFT JOIN aucs USING (dimension, dimension_value)
