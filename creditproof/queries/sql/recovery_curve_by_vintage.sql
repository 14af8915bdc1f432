WITH cases AS (
    SELECT DISTINCT *, year(default_date)::INT AS vintage
    FROM default_register
    WHERE default_date IS NOT NULL AND isfinite(ead_at_default) AND ead_at_default > 0
), flows AS (
    SELECT vintage, greatest(date_diff('month', default_date, value_date), 0) AS months_since_default, net
    FROM cases JOIN {{_flows}} USING (default_id)
    WHERE value_date IS NOT NULL
), months AS (
    SELECT vintage, unnest(generate_series(0, coalesce(last_month, 0)))::INT AS months_since_default, n_cases, total_ead
    FROM (SELECT vintage, count(*) AS n_cases, sum(ead_at_default) AS total_ead FROM cases GROUP BY vintage)
    LEFT JOIN (SELECT vintage, max(months_since_default) AS last_month FROM flows GROUP BY vintage) USING (vintage)
)
SELECT months.*, coalesce(sum(net), 0) AS net_recovery,
    sum(net_recovery) OVER (PARTITION BY vintage ORDER BY months_since_default) / total_ead AS cumulative_recovery_rate
FROM months LEFT JOIN flows USING (vintage, months_since_default)
GROUP BY vintage, months_since_default, n_cases, total_ead
