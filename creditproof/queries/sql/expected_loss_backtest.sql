SELECT segment, obs_year, count(*) AS n_obs, sum(ead) AS total_ead, sum(predicted_pd * lgd * ead) AS expected_loss,
    coalesce(sum(realized_lgd * ead_at_default) FILTER (default_12m = 1), 0) AS realized_loss,
    count(*) FILTER (default_12m = 1 AND (realized_lgd IS NULL OR ead_at_default IS NULL)) AS n_unresolved,
    realized_loss / nullif(expected_loss, 0) AS loss_ratio
FROM {{_exposures}}
GROUP BY segment, obs_year
