SELECT segment, cohort_quarter, count(*) AS n_obs, avg(predicted_pd) AS avg_pd, avg(default_12m) AS observed_dr
FROM {{_portfolio}}
WHERE obs_year >= 2020
GROUP BY ALL
