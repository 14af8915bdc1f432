-- The segment that always has a row.
SELECT 'OVERALL' AS segment
