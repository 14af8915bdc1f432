SELECT
    CASE grouping(rag_status, severity, module_name)
        WHEN 7 THEN 'TOTAL' WHEN 3 THEN 'RAG' WHEN 1 THEN 'SEVERITY' ELSE 'MODULE'
    END AS rollup_level,
    rag_status, severity, module_name,
    count(*) AS n_findings, count(*) - count(closed_date) AS n_open, count(DISTINCT model_name) AS n_models
FROM {{_history}}
GROUP BY ROLLUP (rag_status, severity, module_name)
