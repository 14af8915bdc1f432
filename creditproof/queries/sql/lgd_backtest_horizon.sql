SELECT label AS recovery_horizon, * EXCLUDE (sheet, label, rag_status)
FROM {{run_lgd_validation}}
WHERE sheet = 'Recovery_Horizon'
