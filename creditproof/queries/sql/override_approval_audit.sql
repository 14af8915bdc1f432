WITH matched AS (
    SELECT record_id, p.facility_id, obs_date, override_id, override_flag,
        override_id IS NOT NULL AND coalesce(valid_until >= obs_date, true) AS in_force,
        isfinite(o.pd_post_override) AND abs(p.pd_post_override - o.pd_post_override) <= 0.000001 AS same_pd
    FROM {{_portfolio}} p
    LEFT JOIN (SELECT * FROM pd_overrides WHERE upper(trim(decision, ' ')) = 'APPROVED') o
        ON o.facility_id = p.facility_id AND valid_from <= obs_date
    WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, override_id DESC) = 1
)
SELECT record_id, facility_id, obs_date, override_id,
    CASE
        WHEN override_flag IS DISTINCT FROM 1 THEN 'NOT_APPLIED'
        WHEN override_id IS NULL THEN 'NO_APPROVAL'
        WHEN NOT in_force THEN 'EXPIRED'
        WHEN same_pd IS NOT TRUE THEN 'PD_DIFFERS'
        ELSE 'MATCHED'
    END AS audit_status
FROM matched
WHERE override_flag = 1 OR in_force
