SELECT if(override_flag = 1, 'Overridden', 'Not Overridden') AS override_status,
    count(*) AS n_accounts, sum(default_12m)::BIGINT AS n_defaults,
    100 * avg(default_12m) AS default_rate_pct, 100 * avg(predicted_pd) AS avg_pd_pct,
    100 * avg(if(override_flag = 1 AND pd_post_override IS NOT NULL, pd_post_override, predicted_pd)) AS avg_post_pd_pct
FROM {{_portfolio}}
GROUP BY ALL
