-- The grade of a PD bias in a column named bias_pct.
CASE WHEN abs(bias_pct) <= 1 THEN 'GREEN' WHEN abs(bias_pct) <= 2 THEN 'AMBER' WHEN abs(bias_pct) > 2 THEN 'RED' END
