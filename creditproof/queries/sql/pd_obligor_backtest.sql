WITH first_days AS (
    SELECT * FROM {{_portfolio}}
    WHERE customer_id IS NOT NULL AND obs_date IS NOT NULL AND predicted_pd IS NOT NULL AND default_12m IN (0, 1)
    QUALIFY obs_date = min(obs_date) OVER (PARTITION BY customer_id, obs_year)
), customers AS (
    SELECT obs_year, max(predicted_pd) AS pd, max(default_12m) AS default_12m
    FROM first_days
    GROUP BY customer_id, obs_year
), ranked AS (
    SELECT *, (rank() OVER by_pd + count(*) OVER by_pd) / 2 AS midrank
    FROM customers
    WINDOW by_pd AS (PARTITION BY obs_year ORDER BY pd)
)
SELECT obs_year, count(*) AS n_customers, sum(default_12m)::BIGINT AS n_defaulted, {{_auc}} AS auc,
    100 * avg(pd) AS predicted_pd_pct, 100 * n_defaulted / n_customers AS observed_dr_pct,
    observed_dr_pct - predicted_pd_pct AS bias_pct
FROM ranked
GROUP BY obs_year
