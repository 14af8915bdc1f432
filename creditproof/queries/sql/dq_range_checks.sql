WITH rules(variable, lower_bound, upper_bound) AS (
    VALUES ('predicted_pd', 0.0003::DOUBLE, 1::DOUBLE), ('pd_post_override', 0.0003, 1), ('predicted_ccf', 0, 1.5),
        ('rating_grade', 1, 10), ('default_12m', 0, 1)
), long AS (
    UNPIVOT (SELECT predicted_pd, pd_post_override, predicted_ccf, rating_grade, default_12m FROM {{_portfolio}})
    ON COLUMNS(*) INTO NAME variable VALUE x
)
SELECT variable, lower_bound, upper_bound, count(x) AS n_checked,
    count(*) FILTER (x < lower_bound) AS n_below, count(*) FILTER (x > upper_bound) AS n_above,
    if(n_below > 0 OR n_above > 0, 'FAIL', 'PASS') AS result
FROM rules LEFT JOIN long USING (variable)
GROUP BY variable, lower_bound, upper_bound
