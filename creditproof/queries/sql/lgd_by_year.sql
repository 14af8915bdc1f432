SELECT label::INT AS obs_year, * EXCLUDE (sheet, label, rag_status) FROM {{run_lgd_validation}} WHERE sheet = 'By_Year'
