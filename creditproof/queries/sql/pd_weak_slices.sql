SELECT segment, rating_grade, industry, region, count(*) AS n_obs, sum(default_12m)::BIGINT AS n_defaults,
    sum(predicted_pd) AS expected_defaults, 100 * (n_defaults - expected_defaults) / n_obs AS bias_pct,
    (n_defaults - expected_defaults) / sqrt(sum(predicted_pd * (1 - predicted_pd))) AS z_score
FROM raw_portfolio
WHERE predicted_pd > 0 AND predicted_pd < 1 AND default_12m IN (0, 1)
GROUP BY CUBE (segment, rating_grade, industry, region)
HAVING n_obs >= 30 AND abs(bias_pct) > 2 AND abs(z_score) > 3
    AND grouping(segment, rating_grade, industry, region) < 15
    AND bit_count(grouping(segment, rating_grade, industry, region))
        = 4 - list_count([segment, rating_grade::VARCHAR, industry, region])
