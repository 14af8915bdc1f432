WITH initial AS {{_current_snapshots}},
deciding AS (
    SELECT * FROM portfolio_corrections
    WHERE obs_date IS NOT NULL AND change_type IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT facility_id, obs_date, segment, predicted_pd, default_12m, realized_lgd,
    'KEPT' AS origin, NULL::BIGINT AS correction_id
FROM initial ANTI JOIN deciding USING (facility_id, obs_date)
UNION ALL
SELECT facility_id, obs_date, c.segment, if(isfinite(c.predicted_pd), c.predicted_pd, NULL), c.default_12m,
    if(isfinite(c.realized_lgd), c.realized_lgd, NULL), if(record_id IS NULL, 'INSERTED', 'UPDATED'), correction_id
FROM deciding c LEFT JOIN initial USING (facility_id, obs_date)
WHERE change_type = 'U'
