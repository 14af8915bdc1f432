WITH grades AS (
    SELECT obs_year, rating_grade, count(*) AS n, sum(if(current_drawn > 0, current_drawn, 0)) AS drawn
    FROM {{_portfolio}}
    WHERE obs_year IS NOT NULL AND rating_grade BETWEEN 1 AND 10
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER same_year AS share, drawn / nullif(sum(drawn) OVER same_year, 0) AS drawn_share
    FROM grades
    WINDOW same_year AS (PARTITION BY obs_year)
)
SELECT obs_year, sum(n)::BIGINT AS n_obs, count(*) AS n_grades, sum(share ^ 2) AS herfindahl,
    sum(drawn_share ^ 2) AS exposure_herfindahl,
    last(rating_grade ORDER BY n, rating_grade) AS largest_grade, max(share) AS largest_share
FROM shares
GROUP BY obs_year
