WITH defaults AS (
    SELECT segment, predicted_lgd AS p, realized_lgd AS r
    FROM {{_scoped}}
    WHERE default_12m = 1 AND p IS NOT NULL AND r IS NOT NULL
)
SELECT * FROM {{_concordance}}
