SELECT count(*) AS n_defaults, 100 * avg(p) AS predicted_lgd, 100 * avg(r) AS realized_lgd,
    realized_lgd - predicted_lgd AS bias, 100 * avg(abs(r - p)) AS mae, 100 * sqrt(avg((r - p) ^ 2)) AS rmse,
    if(isfinite(corr(p, r)), corr(p, r), NULL) AS correlation, {{_bias_status}} AS rag_status
FROM (SELECT predicted_lgd AS p, realized_lgd AS r FROM {{_portfolio}} WHERE default_12m = 1 AND r IS NOT NULL)
