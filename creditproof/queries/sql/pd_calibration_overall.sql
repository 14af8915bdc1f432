SELECT count(*) AS n_total, sum(default_12m)::BIGINT AS n_defaults,
    100 * avg(default_12m) AS observed_dr_pct, 100 * avg(predicted_pd) AS predicted_pd_pct,
    observed_dr_pct - predicted_pd_pct AS bias_pct,
    observed_dr_pct / nullif(predicted_pd_pct, 0) AS accuracy_ratio,
    {{_pd_bias_status}} AS rag_status
FROM {{_portfolio}}
