WITH complete AS (
    SELECT least(greatest(floor(10 * (current_drawn / credit_limit)), 0), 9)::INT AS utilization_band,
        (ead_at_default - current_drawn) / undrawn AS raw, predicted_ccf AS p, realized_ccf AS r
    FROM {{_drawdowns}}
    WHERE credit_limit > 0 AND p IS NOT NULL AND r IS NOT NULL
)
SELECT utilization_band, count(*) AS n_defaults,
    count(*) FILTER (raw < 0) AS n_floored, count(*) FILTER (raw > 1.5) AS n_capped,
    100 * avg(p) AS predicted_ccf, 100 * avg(r) AS realized_ccf, realized_ccf - predicted_ccf AS bias,
    {{_bias_status}} AS rag_status
FROM complete
GROUP BY utilization_band
