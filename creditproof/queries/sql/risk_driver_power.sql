WITH labelled AS (
    FROM {{_portfolio}} WHERE default_12m IN (0, 1)
), numbers AS (
    SELECT default_12m,
        unnest(['pd_score', 'predicted_pd', 'rating_grade', 'credit_limit', 'current_drawn']) AS variable,
        unnest([pd_score::DOUBLE, predicted_pd, rating_grade, credit_limit, current_drawn]) AS value
    FROM labelled
), ranked AS (
    SELECT *, if(value IS NULL, NULL, (rank() OVER by_value + count(*) OVER by_value) / 2) AS midrank,
        count(value) OVER (PARTITION BY variable) AS n
    FROM numbers
    WINDOW by_value AS (PARTITION BY variable ORDER BY value NULLS LAST)
), binned AS (
    SELECT default_12m, variable, floor(10 * midrank / (n + 1))::VARCHAR AS bin FROM ranked
    UNION ALL
    SELECT default_12m, unnest(['segment', 'industry', 'region']), unnest([segment, industry, region]) FROM labelled
), shares AS (
    SELECT variable, count(bin) AS n_values,
        sum(default_12m) / nullif(sum(sum(default_12m)) OVER (PARTITION BY variable), 0) AS of_defaults,
        sum(1 - default_12m) / nullif(sum(sum(1 - default_12m)) OVER (PARTITION BY variable), 0) AS of_others
    FROM binned
    GROUP BY variable, bin
), information AS (
    SELECT variable, sum(n_values) AS n_obs, count(*) AS n_bins, sum((d - g) * ln(d / g)) AS information_value
    FROM (
        SELECT *, if(of_defaults = 0, 0.0001, of_defaults) AS d, if(of_others = 0, 0.0001, of_others) AS g FROM shares
    )
    GROUP BY variable
), aucs AS (
    SELECT variable, {{_auc}} AS rising_auc FROM ranked WHERE value IS NOT NULL GROUP BY variable
)
SELECT variable, coalesce(n_obs, 0)::BIGINT AS n_obs, if(variable = 'pd_score', 1 - rising_auc, rising_auc) AS auc,
    2 * auc - 1 AS gini, coalesce(n_bins, 0) AS n_bins, information_value
FROM unnest([
    'pd_score', 'predicted_pd', 'rating_grade', 'credit_limit', 'current_drawn', 'segment', 'industry', 'region'
]) listed (variable)
LEFT JOIN information USING (variable)
LEFT JOIN aucs USING (variable)
