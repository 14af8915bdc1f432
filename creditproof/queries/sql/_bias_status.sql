-- The grade of an LGD or CCF bias in a column named bias.
CASE WHEN abs(bias) <= 5 THEN 'GREEN' WHEN abs(bias) <= 10 THEN 'AMBER' WHEN abs(bias) > 10 THEN 'RED' END
