WITH tests AS (
    SELECT 'Overall AUC' AS test_name, segment, 'AUC' AS metric_name, auc AS metric_value,
        0.7::DOUBLE AS threshold, rag_status
    FROM {{pd_auc_overall}}
    UNION ALL
    SELECT 'Segment AUC', segment, 'AUC', auc, 0.6, rag_status FROM {{pd_auc_by_segment}}
    UNION ALL
    SELECT 'Calibration Bias', 'OVERALL', 'Bias_Pct', bias_pct, 1, rag_status FROM {{pd_calibration_overall}}
    UNION ALL
    SELECT 'PSI Score Stability', period, 'PSI', psi, 0.1, rag_status
    FROM {{pd_psi_summary_independent}}
    WHERE period <> 'N/A'
)
SELECT *, CASE WHEN rag_status = 'RED' THEN 2 WHEN rag_status = 'AMBER' AND test_name <> 'Segment AUC' THEN 3 END
    AS severity
FROM tests
