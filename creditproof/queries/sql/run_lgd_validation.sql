WITH defaults AS (
    SELECT *,
        CASE
            WHEN recovery_months <= 12 THEN '0-12 months'
            WHEN recovery_months <= 24 THEN '13-24 months'
            WHEN recovery_months <= 36 THEN '25-36 months'
            WHEN recovery_months > 36 THEN '36+ months'
            ELSE 'Unknown'
        END AS horizon
    FROM {{_portfolio}}
    WHERE default_12m = 1 AND realized_lgd IS NOT NULL
), whole(sheet, label, haircut) AS (
    VALUES ('Overall', 'OVERALL', 0), ('Stress_Test', 'Base Case', 0), ('Stress_Test', '10% Recovery Haircut', 0.1),
        ('Stress_Test', '20% Recovery Haircut', 0.2), ('Stress_Test', '30% Severe Haircut', 0.3)
), entries AS (
    SELECT sheet, label, recovery_months, predicted_lgd AS p, 1 - (1 - realized_lgd) * (1 - haircut) AS r
    FROM whole LEFT JOIN defaults ON true
    UNION ALL
    SELECT unnest(['By_Segment', 'Recovery_Horizon', 'By_Year']), unnest([segment, horizon, obs_year::VARCHAR]),
        recovery_months, predicted_lgd, realized_lgd
    FROM defaults
)
SELECT sheet, label, count(r) AS n_defaults, avg(recovery_months) AS avg_months,
    100 * avg(p) AS predicted_lgd, 100 * avg(r) AS realized_lgd, realized_lgd - predicted_lgd AS bias,
    if(sheet = 'Overall', {{_bias_status}}, NULL) AS rag_status
FROM entries
GROUP BY sheet, label
