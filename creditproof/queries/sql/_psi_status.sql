-- The grade of a column named psi.
CASE WHEN psi <= 0.1 THEN 'GREEN' WHEN psi <= 0.25 THEN 'AMBER' ELSE 'RED' END
