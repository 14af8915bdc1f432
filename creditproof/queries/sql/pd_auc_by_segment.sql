WITH ranked AS (
    SELECT segment, default_12m, (rank() OVER by_pd + count(*) OVER by_pd) / 2 AS midrank
    FROM raw_portfolio
    WHERE isfinite(predicted_pd) AND default_12m IN (0, 1)
    WINDOW by_pd AS (PARTITION BY segment ORDER BY predicted_pd)
)
SELECT segment, count(midrank) AS n_obs, count(*) FILTER (default_12m = 1) AS n_defaults,
    {{_auc}} AS auc, 2 * auc - 1 AS gini, {{_auc_status}} AS rag_status
FROM (SELECT DISTINCT segment FROM raw_portfolio WHERE segment IS NOT NULL) LEFT JOIN ranked USING (segment)
GROUP BY segment
