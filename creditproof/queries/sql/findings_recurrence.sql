WITH numbered AS (
    SELECT *, 4 * year(finding_date) + quarter(finding_date) AS q,
        q - dense_rank() OVER (PARTITION BY model_name, module_name, test_name, segment ORDER BY q) AS streak
    FROM finding_history
)
SELECT model_name, module_name, test_name, segment, min(finding_date) AS first_date, max(finding_date) AS last_date,
    count(DISTINCT q)::INT AS n_quarters, min(severity) AS worst_severity
FROM numbered
GROUP BY model_name, module_name, test_name, segment, streak
HAVING n_quarters >= 2
