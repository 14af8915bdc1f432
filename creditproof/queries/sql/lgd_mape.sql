WITH defaults AS (
    SELECT * FROM {{_scoped}} WHERE default_12m = 1 AND predicted_lgd IS NOT NULL AND realized_lgd IS NOT NULL
)
SELECT segment, count(*) FILTER (realized_lgd <> 0) AS n_used, count(*) FILTER (realized_lgd = 0) AS n_zero_loss,
    avg(abs((realized_lgd - predicted_lgd) / nullif(realized_lgd, 0))) AS mape, mape <= 0.2 AS within_limit
FROM defaults FULL JOIN {{_overall}} USING (segment)
GROUP BY segment
