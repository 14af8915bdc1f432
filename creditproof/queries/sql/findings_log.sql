SELECT model_name, finding_date, finding_id, module_name, test_name, segment, severity, rag_status, finding_text,
    CASE WHEN severity <= 2 THEN 'ERROR' WHEN severity = 3 THEN 'WARNING' ELSE 'NOTE' END AS log_level
FROM {{_history}}
QUALIFY finding_date = max(finding_date) OVER (PARTITION BY model_name)
