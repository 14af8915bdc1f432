SELECT label AS scenario, * EXCLUDE (sheet, label, rag_status) FROM {{run_lgd_validation}} WHERE sheet = 'Stress_Test'
