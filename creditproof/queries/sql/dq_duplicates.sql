WITH counts AS (
    SELECT count(*) AS n_total,
        unnest(['customer_id obs_date', 'facility_id obs_date', 'record_id']) AS variable,
        unnest([
            count(DISTINCT (customer_id, obs_date)), count(DISTINCT (facility_id, obs_date)), count(DISTINCT record_id)
        ]) AS n_unique
    FROM raw_portfolio
)
SELECT variable, n_total, n_unique, n_total - n_unique AS n_duplicates,
    100 * n_duplicates / n_total AS pct_duplicates, if(pct_duplicates > 1, 'FAIL', 'WARNING') AS result
FROM counts
WHERE n_unique < n_total
