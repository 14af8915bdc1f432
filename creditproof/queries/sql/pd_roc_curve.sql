WITH cutoffs AS (
    SELECT floor(100 * midrank / (n + 1))::INT AS rank_group, predicted_pd AS cutoff_pd,
        count(*) OVER at_or_above / n AS population_share,
        sum(default_12m) OVER at_or_above / nullif(sum(default_12m) OVER (), 0) AS hit_rate,
        sum(1 - default_12m) OVER at_or_above / nullif(sum(1 - default_12m) OVER (), 0) AS false_alarm_rate
    FROM {{_scoped_ranks}}
    WHERE segment = 'OVERALL'
    WINDOW at_or_above AS (ORDER BY predicted_pd DESC)
)
SELECT *, max(abs(hit_rate - false_alarm_rate)) OVER () AS ks
FROM cutoffs
QUALIFY row_number() OVER (PARTITION BY rank_group ORDER BY cutoff_pd) = 1
