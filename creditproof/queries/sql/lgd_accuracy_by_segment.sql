SELECT label AS segment, * EXCLUDE (sheet, label, rag_status) FROM {{run_lgd_validation}} WHERE sheet = 'By_Segment'
