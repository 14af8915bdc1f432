WITH matched AS (
    SELECT record_id, p.facility_id, obs_date, default_12m,
        if(default_id IS NULL, 'UNSUPPORTED_FLAG', 'UNFLAGGED_DEFAULT') AS issue,
        default_id, (default_date - obs_date)::INT AS days_to_default
    FROM raw_portfolio p
    LEFT JOIN default_register d ON d.facility_id = p.facility_id AND default_date - obs_date BETWEEN 1 AND 365
    WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY default_date, default_id) = 1
)
SELECT * FROM matched WHERE (default_id IS NULL) = (default_12m IS NOT DISTINCT FROM 1)
