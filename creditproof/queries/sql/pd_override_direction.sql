SELECT
    CASE
        WHEN final_pd < predicted_pd * 0.95 THEN 'Risk Downgraded'
        WHEN final_pd > predicted_pd * 1.05 THEN 'Risk Upgraded'
        ELSE 'No Material Change'
    END AS direction,
    count(*) AS n_overrides, 100 * avg(default_12m) AS default_rate_pct,
    100 * avg(predicted_pd) AS avg_original_pd, 100 * avg(final_pd) AS avg_final_pd
FROM (SELECT *, coalesce(pd_post_override, predicted_pd) AS final_pd FROM {{_portfolio}} WHERE override_flag = 1)
GROUP BY ALL
