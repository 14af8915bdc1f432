WITH recoveries AS (
    SELECT default_id, sum(net) AS net FROM {{_flows}} WHERE value_date IS NOT NULL GROUP BY default_id
), matched AS (
    SELECT record_id, p.facility_id, obs_date, default_id, realized_lgd,
        if(isfinite(d.ead_at_default) AND d.ead_at_default > 0, 1 - coalesce(net, 0) / d.ead_at_default, NULL)
            AS cashflow_lgd,
        CASE
            WHEN closed_date IS NULL THEN if(realized_lgd IS NULL, NULL, 'CASE_STILL_OPEN')
            WHEN realized_lgd IS NULL THEN 'LGD_MISSING'
            WHEN abs(realized_lgd - cashflow_lgd) > 0.1 THEN 'LGD_DIFFERS'
        END AS issue
    FROM {{_portfolio}} p
    JOIN default_register d ON d.facility_id = p.facility_id AND default_date - obs_date BETWEEN 1 AND 365
    LEFT JOIN recoveries USING (default_id)
    WHERE default_12m = 1
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY default_date, default_id) = 1
)
SELECT * FROM matched WHERE issue IS NOT NULL
