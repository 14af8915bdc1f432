WITH long AS (
    SELECT obs_year,
        unnest(['segment', 'rating_grade', 'industry', 'region']) AS characteristic,
        unnest([segment, rating_grade::VARCHAR, industry, region]) AS category
    FROM {{_portfolio}}
    WHERE obs_year >= 2021 AND {{_has_base}}
), shares AS (
    SELECT characteristic, obs_year, category,
        count(*) / sum(count(*)) OVER (PARTITION BY characteristic, obs_year) AS share
    FROM long
    GROUP BY characteristic, obs_year, category
), parts AS (
    SELECT characteristic, later.obs_year,
        coalesce(max(share) FILTER (shares.obs_year = 2021), 0.0001) AS b,
        coalesce(max(share) FILTER (shares.obs_year > 2021), 0.0001) AS c
    FROM shares JOIN (SELECT DISTINCT obs_year FROM long WHERE obs_year > 2021) later
        ON shares.obs_year IN (2021, later.obs_year)
    GROUP BY characteristic, later.obs_year, category
)
SELECT characteristic, obs_year, count(*) AS n_categories, sum((c - b) * ln(c / b)) AS csi,
    CASE WHEN csi <= 0.1 THEN 'GREEN' WHEN csi <= 0.25 THEN 'AMBER' ELSE 'RED' END AS rag_status
FROM parts
GROUP BY characteristic, obs_year
