SELECT DISTINCT default_id, record_id, facility_id, obs_date, default_date,
    (default_date - obs_date)::INT AS days_to_default, rating_grade, predicted_pd
FROM {{_portfolio}} JOIN default_register USING (facility_id)
WHERE days_to_default BETWEEN 1 AND 365
