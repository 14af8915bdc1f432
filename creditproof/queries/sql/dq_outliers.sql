WITH sorted AS (
    SELECT coalesce(list_sort(list_filter(list(COLUMNS([
        'predicted_pd', 'predicted_lgd', 'realized_lgd', 'credit_limit', 'current_drawn', 'predicted_ccf',
        'ead_at_default', 'pd_post_override'
    ])), lambda x: x IS NOT NULL)), [])
    FROM {{_portfolio}}
), fences AS (
    SELECT variable, v, len(v) AS n_valid,
        (v[(n_valid + 3) // 4] + v[n_valid // 4 + 1]) / 2 AS q1,
        (v[(3 * n_valid + 3) // 4] + v[3 * n_valid // 4 + 1]) / 2 AS q3,
        q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM (UNPIVOT sorted ON COLUMNS(*) INTO NAME variable VALUE v)
)
SELECT * EXCLUDE v,
    len(list_filter(v, lambda x: x < lower_fence OR x > upper_fence)) AS n_outliers,
    100 * n_outliers / nullif(n_valid, 0) AS pct_outliers,
    CASE WHEN pct_outliers > 2 THEN 'WARNING' WHEN n_valid > 0 THEN 'PASS' END AS result
FROM fences
