WITH entries AS (
    SELECT facility_id, rating_grade, grade_pd, obs_date AS entered
    FROM raw_portfolio JOIN master_scale USING (rating_grade)
    WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY obs_date, loaded_at DESC, record_id DESC) = 1
), spells AS (
    SELECT rating_grade, grade_pd, min(default_date) IS NOT NULL AS defaulted,
        coalesce(min(default_date), watched_until) - entered AS duration
    FROM entries
    JOIN (SELECT facility_id, max(obs_date) + 365 AS watched_until FROM raw_portfolio GROUP BY ALL) USING (facility_id)
    LEFT JOIN default_register cases
        ON cases.facility_id = entries.facility_id AND default_date > entered AND default_date <= watched_until
    GROUP BY entries.facility_id, rating_grade, grade_pd, entered, watched_until
), exits AS (
    SELECT rating_grade, grade_pd, duration, ceil(duration / 365)::INT AS exit_year, count(*) AS n,
        count(*) FILTER (defaulted) AS d,
        sum(count(*)) OVER (PARTITION BY rating_grade ORDER BY duration DESC) AS at_risk
    FROM spells
    GROUP BY rating_grade, grade_pd, duration
)
SELECT rating_grade, horizon_year,
    sum(n) FILTER (exit_year >= horizon_year)::BIGINT AS n_at_risk,
    sum(d) FILTER (exit_year = horizon_year)::BIGINT AS n_defaults,
    1 - product(1 - d / at_risk) FILTER (exit_year <= horizon_year) AS cumulative_dr,
    1 - (1 - grade_pd) ^ horizon_year AS implied_dr
FROM (SELECT DISTINCT rating_grade, exit_year AS horizon_year FROM exits) JOIN exits USING (rating_grade)
GROUP BY rating_grade, horizon_year, grade_pd
