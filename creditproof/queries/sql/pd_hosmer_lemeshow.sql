WITH ranked AS (
    SELECT *,
        floor(5 * (rank() OVER by_pd + count(*) OVER by_pd) / (count(*) OVER (PARTITION BY segment) + 1)) AS decile
    FROM {{_scoped}}
    WHERE predicted_pd > 0 AND predicted_pd < 1 AND default_12m IN (0, 1)
    WINDOW by_pd AS (PARTITION BY segment ORDER BY predicted_pd)
), deciles AS (
    SELECT segment, count(*) AS m, sum(default_12m) AS o, sum(predicted_pd) AS e FROM ranked GROUP BY segment, decile
), tests AS (
    SELECT segment, coalesce(sum(m), 0)::BIGINT AS n_obs, count(m)::INT AS n_bins,
        sum((o - e) ^ 2 / (e * (1 - e / m))) AS statistic
    FROM deciles FULL JOIN {{_overall}} USING (segment)
    GROUP BY segment
), tails AS (
    -- One minus the power series of the lower tail. Beyond 200 the upper tail is far below 1e-12.
    SELECT segment, 1 - sum(exp(k * ln(x) - x - lgamma(k + 1))) AS tail
    FROM (
        SELECT segment, least(greatest(statistic, 1e-300), 200) / 2 AS x, (n_bins - 2) / 2 + unnest(range(400)) AS k
        FROM tests
        WHERE n_bins > 2
    )
    GROUP BY segment
)
SELECT tests.*, if(tail < 1e-12, 0, tail) AS p_value, p_value >= 0.05 AS passed
FROM tests LEFT JOIN tails USING (segment)
