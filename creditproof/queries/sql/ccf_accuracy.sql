SELECT n_defaults, predicted_ccf, realized_ccf, bias, mae, correlation, rag_status
FROM {{run_ead_ccf_validation}}
WHERE scope = 'OVERALL'
