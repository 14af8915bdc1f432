WITH dates AS (SELECT DISTINCT facility_id, obs_date FROM raw_portfolio WHERE obs_date IS NOT NULL)
SELECT a.facility_id, a.obs_date AS last_seen, min(b.obs_date) AS next_seen,
    (date_diff('month', date_trunc('quarter', last_seen), date_trunc('quarter', next_seen)) // 3 - 1)::INT
        AS n_missing_quarters
FROM dates a JOIN dates b ON b.facility_id = a.facility_id AND b.obs_date > a.obs_date
GROUP BY a.facility_id, a.obs_date
HAVING n_missing_quarters > 0
