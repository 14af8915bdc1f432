WITH binned AS {{_base_edge_bins}},
base AS (
    SELECT score_bin, count(*) / sum(count(*)) OVER () AS share FROM binned WHERE obs_year = 2021 GROUP BY score_bin
), later AS (
    SELECT date_trunc('month', obs_date)::DATE AS obs_month, score_bin FROM binned WHERE obs_year > 2021
), parts AS (
    SELECT obs_month, count(*) AS n_obs,
        coalesce(any_value(base.share), 0.0001) AS b,
        coalesce(nullif(count(*) FILTER (later.score_bin IS NOT DISTINCT FROM bins.score_bin), 0) / n_obs, 0.0001) AS c
    FROM later, (SELECT DISTINCT score_bin FROM binned) bins
    LEFT JOIN base ON base.score_bin IS NOT DISTINCT FROM bins.score_bin
    GROUP BY obs_month, bins.score_bin
)
SELECT obs_month, n_obs, sum((c - b) * ln(c / b)) AS psi, {{_psi_status}} AS rag_status
FROM parts
GROUP BY obs_month, n_obs
