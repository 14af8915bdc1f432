SELECT 'OVERALL' AS segment, count(*) AS n_obs, count(*) FILTER (default_12m = 1) AS n_defaults,
    {{_auc}} AS auc, 2 * auc - 1 AS gini, {{_auc_status}} AS rag_status
FROM {{_scoped_ranks}} ranked
WHERE ranked.segment = 'OVERALL'
