-- Each bin's part in the index of each later year, given a table binned (obs_year, score_bin).
WITH shares AS (
    SELECT obs_year, score_bin, count(*) / sum(count(*)) OVER (PARTITION BY obs_year) AS share
    FROM binned
    GROUP BY obs_year, score_bin
), sides AS (
    SELECT obs_year, score_bin, NULL AS base, share AS compared FROM shares WHERE obs_year > 2021
    UNION ALL
    SELECT later.obs_year, base.score_bin, base.share, NULL
    FROM shares base JOIN shares later ON later.obs_year > base.obs_year
    WHERE base.obs_year = 2021
)
SELECT obs_year, score_bin,
    coalesce(max(base), 0.0001) AS base_pct,
    coalesce(max(compared), 0.0001) AS comp_pct,
    (comp_pct - base_pct) * ln(comp_pct / base_pct) AS psi_component
FROM sides
GROUP BY obs_year, score_bin
