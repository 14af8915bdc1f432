WITH known AS (
    SELECT segment, predicted_ccf AS p, realized_ccf AS r FROM {{_drawdowns}} WHERE p IS NOT NULL AND r IS NOT NULL
), defaults AS (
    SELECT 'OVERALL' AS segment, p, r FROM known
    UNION ALL
    SELECT * FROM known WHERE segment <> 'OVERALL'
)
SELECT * FROM {{_concordance}}
