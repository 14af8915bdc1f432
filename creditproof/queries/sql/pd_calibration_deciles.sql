WITH ranked AS (
    SELECT predicted_pd AS pd, default_12m,
        floor(5 * (rank() OVER by_pd + count(*) OVER by_pd) / (count(predicted_pd) OVER () + 1)) AS tenth
    FROM {{_portfolio}}
    WINDOW by_pd AS (ORDER BY predicted_pd NULLS LAST)
)
SELECT if(pd IS NULL, NULL, tenth)::INT AS decile, count(*) AS n_obs, sum(default_12m)::BIGINT AS n_defaults,
    100 * avg(pd) AS predicted_pd, 100 * avg(default_12m) AS observed_dr, observed_dr - predicted_pd AS bias,
    100 * min(pd) AS pd_min, 100 * max(pd) AS pd_max
FROM ranked
GROUP BY decile
