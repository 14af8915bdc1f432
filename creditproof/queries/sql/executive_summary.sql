SELECT 'Overall AUC' AS kpi, auc AS kpi_value, rag_status AS status FROM {{pd_auc_overall}}
UNION ALL
SELECT 'Gini', gini, rag_status FROM {{pd_auc_overall}}
UNION ALL
SELECT 'Calibration Bias', bias_pct, rag_status FROM {{pd_calibration_overall}}
UNION ALL
SELECT 'LGD Bias', bias, rag_status FROM {{lgd_accuracy_overall}}
UNION ALL
SELECT 'EAD Ratio', ead_ratio, NULL FROM {{ead_accuracy}}
UNION ALL
SELECT 'Findings', count(*),
    coalesce(arg_max(rag_status, list_position(['GREEN', 'AMBER', 'RED'], rag_status)), 'GREEN')
FROM {{run_full_validation}}
