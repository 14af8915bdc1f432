-- The latest version of each dated snapshot.
SELECT *, count(DISTINCT record_id) OVER (PARTITION BY facility_id, obs_date) AS n_versions
FROM {{_portfolio}}
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC, record_id DESC) = 1
