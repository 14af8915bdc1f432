SELECT segment, count(*) AS n_obs, sum(default_12m)::BIGINT AS n_defaults,
    100 * avg(predicted_pd) AS predicted_pd_pct, 100 * avg(default_12m) AS observed_dr_pct,
    observed_dr_pct - predicted_pd_pct AS bias_pct
FROM {{_portfolio}}
GROUP BY segment
