SELECT n_defaults, avg_ead_predicted, avg_ead_realized, avg_ead_bias, ead_ratio
FROM {{run_ead_ccf_validation}}
WHERE scope = 'OVERALL'
