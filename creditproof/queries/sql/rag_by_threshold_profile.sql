WITH metrics AS (
    SELECT segment, unnest(['AUC', 'PD_BIAS', 'LGD_BIAS', 'CCF_BIAS']) AS metric,
        unnest([auc, pd_bias, lgd_bias, ccf_bias]) AS metric_value
    FROM {{_segment_metrics}}
)
SELECT profile_name, segment, metric, metric_value,
    CASE
        WHEN if(metric = 'AUC', metric_value >= green_limit, abs(metric_value) <= green_limit) THEN 'GREEN'
        WHEN if(metric = 'AUC', metric_value >= amber_limit, abs(metric_value) <= amber_limit) THEN 'AMBER'
        WHEN metric_value IS NOT NULL THEN 'RED'
    END AS rag_status
FROM metrics JOIN threshold_profiles USING (metric)
