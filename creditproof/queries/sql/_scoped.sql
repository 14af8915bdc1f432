-- Every row under OVERALL and again under its own segment.
SELECT * REPLACE ('OVERALL' AS segment) FROM {{_portfolio}}
UNION ALL
SELECT * FROM {{_portfolio}} WHERE segment <> 'OVERALL'
