SELECT segment, date_trunc('month', obs_date)::DATE AS obs_month, count(*) AS n_obs,
    sum(default_12m)::BIGINT AS n_defaults,
    100 * avg(predicted_pd) AS predicted_pd_pct, 100 * avg(default_12m) AS observed_dr_pct,
    observed_dr_pct - predicted_pd_pct AS bias_pct, {{_pd_bias_status}} AS rag_status
FROM (SELECT DISTINCT * FROM {{_portfolio}} WHERE obs_date IS NOT NULL)
GROUP BY segment, obs_month
