WITH records AS (
    SELECT default_12m, predicted_pd, coalesce(p.pd_post_override, predicted_pd) AS final_pd,
        CASE
            WHEN override_id IS NULL OR valid_until < obs_date THEN 'UNAPPROVED'
            ELSE coalesce(nullif(upper(trim(reason_code, ' ')), ''), 'NOT_GIVEN')
        END AS reason
    FROM {{_portfolio}} p
    LEFT JOIN (SELECT * FROM pd_overrides WHERE upper(trim(decision, ' ')) = 'APPROVED') o
        ON o.facility_id = p.facility_id AND valid_from <= obs_date
    WHERE obs_date IS NOT NULL AND override_flag = 1 AND default_12m IN (0, 1)
        AND predicted_pd > 0 AND predicted_pd < 1 AND final_pd BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, override_id DESC) = 1
)
SELECT reason, count(*) AS n_overrides, 100 * avg(default_12m) AS default_rate_pct,
    100 * avg(predicted_pd) AS avg_original_pd, 100 * avg(final_pd) AS avg_final_pd,
    avg((default_12m - predicted_pd) ^ 2) AS brier_model, avg((default_12m - final_pd) ^ 2) AS brier_final,
    brier_final < brier_model AS improved
FROM records
GROUP BY reason
