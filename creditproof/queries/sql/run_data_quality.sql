SELECT 'Missing Values' AS check_name, variable, result, n_missing || ' rows have no value' AS detail,
    n_missing AS records_affected, pct_missing AS pct_affected
FROM {{dq_missing_values}}
WHERE pct_missing > 5
UNION ALL
SELECT 'Duplicates', variable, result, n_duplicates || ' rows repeat a key', n_duplicates, pct_duplicates
FROM {{dq_duplicates}}
WHERE variable = 'customer_id obs_date'
UNION ALL
SELECT 'Outliers', variable, result,
    n_outliers || ' values lie more than 3 interquartile ranges beyond the quartiles', n_outliers, pct_outliers
FROM {{dq_outliers}}
WHERE variable = 'predicted_pd' AND pct_outliers > 2
UNION ALL
SELECT 'PD Range', variable, result, (n_below + n_above) || ' PDs are not from 0.0003 to 1', n_below + n_above, NULL
FROM {{dq_range_checks}}
WHERE variable = 'predicted_pd' AND result = 'FAIL'
