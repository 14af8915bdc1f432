SELECT count(*) AS n_records, min(obs_date) AS min_date, max(obs_date) AS max_date,
    count(DISTINCT obs_date) AS n_periods, n_records < 1000 AS sample_too_small
FROM raw_portfolio
