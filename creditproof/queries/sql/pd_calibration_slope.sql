WITH points AS (
    SELECT segment, avg(predicted_pd) AS x, avg(default_12m) AS y
    FROM {{_scoped_ranks}}
    GROUP BY segment, floor(10 * midrank / (n + 1))
)
SELECT segment, count(x)::INT AS n_bins,
    if(n_bins > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope, avg(y) - slope * avg(x) AS intercept,
    slope BETWEEN 0.8 AND 1.2 AS slope_ok, abs(intercept) <= 0.02 AS intercept_ok
FROM points FULL JOIN {{_overall}} USING (segment)
GROUP BY segment
