WITH metrics AS (
    SELECT * FROM {{_segment_metrics}} WHERE segment <> 'OVERALL'
    UNION ALL
    SELECT segment, auc, n_obs, bias_pct / 100, n_total, lgd.bias / 100, lgd.n_defaults, ccf.bias / 100, ccf.n_defaults
    FROM {{pd_auc_overall}}
    POSITIONAL JOIN {{pd_calibration_overall}}
    POSITIONAL JOIN {{lgd_accuracy_overall}} lgd
    POSITIONAL JOIN {{ccf_accuracy}} ccf
)
SELECT unnest(['PD', 'PD', 'LGD', 'EAD_CCF']) AS module_name, segment,
    unnest(['AUC', 'Bias_Pct', 'LGD_Bias', 'CCF_Bias']) AS metric_name,
    unnest([auc, 100 * pd_bias, 100 * lgd_bias, 100 * ccf_bias]) AS metric_value,
    unnest([n_ranked, n_rows, n_lgd, n_ccf]) AS n_observations,
    DATE '2026-06-30' AS calculation_date
FROM metrics
