WITH snapshots AS (
    SELECT segment, predicted_pd, if(obs_year = 2021, 'base', obs_year || 'Q' || quarter(obs_date)) AS obs_quarter
    FROM {{_portfolio}}
    WHERE obs_year >= 2021 AND segment IS NOT NULL
    QUALIFY count(*) FILTER (obs_year = 2021) OVER (PARTITION BY segment) >= 100
), base AS (
    SELECT segment, predicted_pd,
        floor(5 * (rank() OVER by_pd + count(*) OVER by_pd) / (count(*) OVER (PARTITION BY segment) + 1)) AS decile
    FROM snapshots
    WHERE obs_quarter = 'base' AND predicted_pd IS NOT NULL
    WINDOW by_pd AS (PARTITION BY segment ORDER BY predicted_pd)
), edges AS (
    SELECT segment, max(predicted_pd) AS edge FROM base WHERE decile < 9 GROUP BY segment, decile
), binned AS (
    SELECT *, (SELECT count(*) FROM edges e WHERE e.segment = s.segment AND edge < predicted_pd) AS n_edges
    FROM snapshots s
), shares AS (
    SELECT segment, obs_quarter, bin, count(*) AS n_obs,
        coalesce(nullif(count(*) FILTER (bin = if(predicted_pd IS NULL, -1, n_edges)), 0) / n_obs, 0.0001) AS share
    FROM binned, range(-1, 10) bins(bin)
    GROUP BY segment, obs_quarter, bin
)
SELECT segment, c.obs_quarter, c.n_obs, sum((c.share - b.share) * ln(c.share / b.share)) AS psi,
    {{_psi_status}} AS rag_status
FROM shares c JOIN shares b USING (segment, bin)
WHERE b.obs_quarter = 'base' AND c.obs_quarter <> 'base'
GROUP BY segment, c.obs_quarter, c.n_obs
