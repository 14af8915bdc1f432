WITH scored AS (
    SELECT segment, default_12m AS y, predicted_pd AS model,
        if(override_flag = 1 AND pd_post_override IS NOT NULL, pd_post_override, predicted_pd) AS final
    FROM {{_scoped}}
    WHERE predicted_pd IS NOT NULL AND default_12m IN (0, 1)
), placed AS (
    -- A row's mean rank among all rows less that within its class counts the other class's rows below it.
    SELECT segment, y,
        (rank() OVER m + count(*) OVER m - rank() OVER my - count(*) OVER my) / 2 AS below_model,
        (rank() OVER f + count(*) OVER f - rank() OVER fy - count(*) OVER fy) / 2 AS below_final,
        nullif(count(*) OVER (PARTITION BY segment) - count(*) OVER (PARTITION BY segment, y), 0) AS n_other
    FROM scored
    WINDOW m AS (PARTITION BY segment ORDER BY model), my AS (PARTITION BY segment, y ORDER BY model),
        f AS (PARTITION BY segment ORDER BY final), fy AS (PARTITION BY segment, y ORDER BY final)
)
SELECT segment,
    avg(below_model / n_other) FILTER (y = 1) AS auc_model,
    avg(below_final / n_other) FILTER (y = 1) AS auc_final,
    sqrt(
        var_samp((below_final - below_model) / n_other) FILTER (y = 1) / sum(y)
        + var_samp((below_model - below_final) / n_other) FILTER (y = 0) / sum(1 - y)
    ) AS std_error,
    (auc_final - auc_model) / nullif(std_error, 0) AS z_score, abs(z_score) > 1.96 AS significant
FROM placed FULL JOIN {{_overall}} USING (segment)
GROUP BY segment
