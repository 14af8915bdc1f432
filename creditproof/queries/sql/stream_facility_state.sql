SELECT facility_id, obs_date, record_id, rating_grade, predicted_pd,
    lag(obs_date) OVER history AS previous_date, lag(rating_grade) OVER history AS previous_grade,
    coalesce(previous_grade >= 1 AND rating_grade > previous_grade AND rating_grade <= 10, false) AS downgraded
FROM {{_current_snapshots}}
WINDOW history AS (PARTITION BY facility_id ORDER BY obs_date)
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY facility_id)
