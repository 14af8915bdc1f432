SELECT count(*) AS n_records, sum(default_12m)::BIGINT AS n_defaults,
    100 * avg(default_12m) AS default_rate_pct, 100 * avg(predicted_pd) AS avg_pd_pct,
    min(obs_date) AS min_date, max(obs_date) AS max_date
FROM {{_portfolio}}
