-- The graded index per year, given a table components (obs_year, psi_component).
SELECT obs_year::VARCHAR AS period, sum(psi_component) AS psi, {{_psi_status}} AS rag_status,
    CASE rag_status
        WHEN 'GREEN' THEN 'Stable'
        WHEN 'AMBER' THEN 'Some shift detected'
        ELSE 'Significant population shift'
    END AS interpretation
FROM components
GROUP BY obs_year
UNION ALL
SELECT 'N/A', NULL, 'N/A', 'Insufficient base data' WHERE NOT {{_has_base}}
