-- Rows whose expected loss can be computed, with their segment's mean predicted LGD.
SELECT *,
    greatest(credit_limit - current_drawn, 0) AS undrawn,
    current_drawn + undrawn * predicted_ccf AS ead,
    avg(predicted_lgd) OVER (PARTITION BY segment) AS lgd
FROM {{_portfolio}}
WHERE predicted_pd BETWEEN 0 AND 1 AND segment IS NOT NULL AND obs_date IS NOT NULL
    AND credit_limit IS NOT NULL AND current_drawn IS NOT NULL AND predicted_ccf IS NOT NULL
