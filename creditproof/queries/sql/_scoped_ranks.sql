-- Rows with a PD and an outcome, with the PD's mean rank among the n rows of their scope.
SELECT *, (rank() OVER by_pd + count(*) OVER by_pd) / 2 AS midrank, count(*) OVER (PARTITION BY segment) AS n
FROM {{_scoped}}
WHERE predicted_pd IS NOT NULL AND default_12m IN (0, 1)
WINDOW by_pd AS (PARTITION BY segment ORDER BY predicted_pd)
