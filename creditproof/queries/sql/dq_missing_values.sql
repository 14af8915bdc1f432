WITH counts AS (
    SELECT count(*) - count(COLUMNS(
        * EXCLUDE (cohort_quarter, segment, industry, region, source_system, loaded_at, obs_year)
    ))
    FROM {{_portfolio}}
), shares AS (
    SELECT variable, n_missing,
        100 * n_missing / (SELECT greatest(count(*), 1) FROM raw_portfolio) AS pct_missing
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME variable VALUE n_missing)
)
SELECT *, CASE WHEN pct_missing > 5 THEN 'FAIL' WHEN pct_missing > 1 THEN 'WARNING' ELSE 'PASS' END AS result
FROM shares
