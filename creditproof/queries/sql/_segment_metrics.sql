-- The main metrics, as fractions, of each segment as stored.
SELECT segment, auc, aucs.n_obs AS n_ranked, bias_pct / 100 AS pd_bias, rates.n_obs AS n_rows,
    lgd.bias / 100 AS lgd_bias, coalesce(lgd.n_defaults, 0) AS n_lgd,
    ccf.bias / 100 AS ccf_bias, coalesce(ccf.n_defaults, 0) AS n_ccf
FROM {{pd_auc_by_segment}} aucs
JOIN {{pd_calibration_by_segment}} rates USING (segment)
LEFT JOIN {{lgd_accuracy_by_segment}} lgd USING (segment)
LEFT JOIN {{ccf_by_segment}} ccf USING (segment)
