WITH positions AS (
    SELECT * FROM {{_portfolio}}
    WHERE obs_date IS NOT NULL AND rating_grade BETWEEN 1 AND 10
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, obs_year ORDER BY obs_date DESC, loaded_at DESC, record_id DESC
    ) = 1
), moves AS (
    SELECT a.obs_year AS from_year, a.rating_grade AS from_grade,
        if(a.default_12m = 1, 'DEFAULT', coalesce(b.rating_grade::VARCHAR, 'EXIT')) AS to_state,
        count(*) AS n_facilities
    FROM positions a LEFT JOIN positions b ON b.facility_id = a.facility_id AND b.obs_year = a.obs_year + 1
    WHERE a.obs_year < (SELECT max(obs_year) FROM positions)
    GROUP BY ALL
)
SELECT *, n_facilities / sum(n_facilities) OVER (PARTITION BY from_year, from_grade) AS share FROM moves
