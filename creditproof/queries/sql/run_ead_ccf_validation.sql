SELECT if(grouping(segment) = 1, 'OVERALL', 'SEGMENT') AS scope, segment, count(*) AS n_defaults,
    100 * avg(p) AS predicted_ccf, 100 * avg(r) AS realized_ccf, realized_ccf - predicted_ccf AS bias,
    100 * avg(abs(r - p)) AS mae, if(isfinite(corr(p, r)), corr(p, r), NULL) AS correlation,
    {{_bias_status}} AS rag_status,
    avg(ead_predicted) AS avg_ead_predicted, avg(ead_realized) AS avg_ead_realized,
    avg_ead_realized - avg_ead_predicted AS avg_ead_bias, avg_ead_realized / nullif(avg_ead_predicted, 0) AS ead_ratio
FROM (SELECT segment, predicted_ccf AS p, realized_ccf AS r, ead_predicted, ead_realized FROM {{_drawdowns}})
GROUP BY ROLLUP (segment)
