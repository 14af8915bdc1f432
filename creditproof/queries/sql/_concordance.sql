-- Somers' D per segment of a table "defaults" with predicted values p and realized values r.
WITH pairs AS (
    SELECT a.segment, sign(a.p - b.p) AS agreement
    FROM defaults a JOIN defaults b ON a.segment = b.segment AND a.r > b.r
), sizes AS (
    SELECT segment, count(r) AS n_defaults FROM defaults FULL JOIN {{_overall}} USING (segment) GROUP BY segment
)
SELECT segment, n_defaults, count(agreement) AS n_pairs,
    count(*) FILTER (agreement > 0) AS n_concordant, count(*) FILTER (agreement < 0) AS n_discordant,
    avg(agreement) AS somers_d, (1 + somers_d) / 2 AS generalized_auc
FROM sizes LEFT JOIN pairs USING (segment)
GROUP BY segment, n_defaults
