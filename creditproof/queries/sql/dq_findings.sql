SELECT 'Sample Size' AS test_name, 'OVERALL' AS segment, 2 AS severity, 'N_Records' AS metric_name,
    n_records::DOUBLE AS metric_value, 1000::DOUBLE AS threshold, 'RED' AS rag_status
FROM {{dq_record_summary}}
WHERE n_records < 1000
UNION ALL
SELECT 'Missing Values', variable, if(pct_missing > 20, 2, 3), 'Missing_Pct', pct_missing, 5,
    if(pct_missing > 20, 'RED', 'AMBER')
FROM {{dq_missing_values}}
WHERE pct_missing > 5
UNION ALL
SELECT 'Duplicates', 'OVERALL', if(pct_duplicates > 5, 2, 4), 'Duplicate_Pct', pct_duplicates, 0,
    if(pct_duplicates > 1, 'AMBER', 'GREEN')
FROM {{dq_duplicates}}
WHERE variable = 'customer_id obs_date'
UNION ALL
SELECT 'PD Range Check', 'OVERALL', 2, 'PD_Violations', n_below + n_above, 0, 'RED'
FROM {{dq_range_checks}}
WHERE variable = 'predicted_pd' AND result = 'FAIL'
