WITH binned AS (
    SELECT obs_year,
        (rank() OVER by_pd + count(*) OVER by_pd) / 2 AS midrank,
        count(predicted_pd) OVER (PARTITION BY obs_year) AS n,
        if(predicted_pd IS NULL, NULL, floor(10 * midrank / (n + 1)))::INT AS score_bin
    FROM {{_portfolio}}
    WHERE obs_year >= 2021 AND {{_has_base}}
    WINDOW by_pd AS (PARTITION BY obs_year ORDER BY predicted_pd NULLS LAST)
)
SELECT * FROM {{_psi_components}}
