SELECT source_system, loaded_at::DATE AS load_date, count(*) AS n_rows, n_rows - count(DISTINCT record_id) AS n_repeats,
    n_rows - count(predicted_pd) AS n_missing_pd,
    count(*) FILTER (predicted_pd < 0.0003 OR predicted_pd > 1) AS n_out_of_range,
    count(*) FILTER (loaded_at::DATE - obs_date > 30) AS n_late,
    CASE
        WHEN n_out_of_range > 0 OR 100 * n_repeats > n_rows OR 20 * n_missing_pd > n_rows THEN 'FAIL'
        WHEN n_repeats > 0 OR 100 * n_missing_pd > n_rows THEN 'WARNING'
        ELSE 'PASS'
    END AS result
FROM {{_portfolio}}
GROUP BY source_system, load_date
