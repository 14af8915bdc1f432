-- The grade of a column named auc.
CASE WHEN auc >= 0.7 THEN 'GREEN' WHEN auc >= 0.6 THEN 'AMBER' WHEN auc < 0.6 THEN 'RED' END
