WITH cases AS (
    SELECT DISTINCT default_id, register.facility_id, default_date, closed_date, ead_at_default, economic_lgd
    FROM default_register register JOIN {{workout_lgd}} USING (default_id)
)
SELECT snapshots.facility_id, obs_date, record_id, predicted_pd, default_id,
    CASE WHEN default_id IS NOT NULL THEN 1 WHEN DATE '2026-06-30' - obs_date >= 365 THEN 0 END AS default_12m,
    if(isfinite(cases.ead_at_default), cases.ead_at_default, NULL) AS ead_at_default,
    if(closed_date IS NULL, NULL, economic_lgd) AS realized_lgd,
    if(closed_date IS NULL, NULL, greatest(date_diff('month', default_date, closed_date), 0))::INT AS recovery_months
FROM {{_current_snapshots}} snapshots
LEFT JOIN cases ON cases.facility_id = snapshots.facility_id AND default_date - obs_date BETWEEN 1 AND 365
QUALIFY row_number() OVER (PARTITION BY snapshots.facility_id, obs_date ORDER BY default_date, default_id) = 1
