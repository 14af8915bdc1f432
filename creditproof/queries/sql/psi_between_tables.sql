WITH books AS (
    SELECT true AS is_base, predicted_pd, predicted_ccf, rating_grade, credit_limit, current_drawn FROM raw_portfolio
    UNION ALL
    SELECT false, predicted_pd, predicted_ccf, rating_grade, credit_limit, current_drawn
    FROM {{portfolio_extract_load}}
    WHERE status = 'OK'
), numbers AS (
    SELECT is_base,
        unnest(['predicted_pd', 'predicted_ccf', 'rating_grade', 'credit_limit', 'current_drawn']) AS variable,
        unnest([
            if(isfinite(x), x, NULL) FOR x IN [predicted_pd, predicted_ccf, rating_grade, credit_limit, current_drawn]
        ]) AS value
    FROM books
    WHERE (SELECT count(DISTINCT is_base) FROM books) = 2
), ranked AS (
    SELECT *, if(value IS NULL, NULL, floor(
        5 * (rank() OVER by_value + count(*) OVER by_value) / (count(value) OVER (PARTITION BY variable, is_base) + 1)
    ))::INT AS decile
    FROM numbers
    WINDOW by_value AS (PARTITION BY variable, is_base ORDER BY value NULLS LAST)
), base_edges AS (
    SELECT variable, list(edge) AS edges
    FROM (SELECT variable, max(value) AS edge FROM ranked WHERE is_base AND decile < 9 GROUP BY variable, decile)
    GROUP BY variable
), binned AS (
    SELECT variable, is_base, unnest(['INDEPENDENT', 'BASE_EDGES']) AS binning,
        unnest([decile, if(value IS NULL, NULL, coalesce(len([e FOR e IN edges IF e < value]), 0))::INT]) AS score_bin
    FROM ranked LEFT JOIN base_edges USING (variable)
), components AS (
    SELECT variable, binning, score_bin,
        coalesce(nullif(count_if(is_base), 0) / (SELECT count_if(is_base) FROM books), 0.0001) AS base_pct,
        coalesce(nullif(count_if(NOT is_base), 0) / (SELECT count_if(NOT is_base) FROM books), 0.0001) AS comp_pct
    FROM binned
    GROUP BY variable, binning, score_bin
)
SELECT *, {{_psi_status}} AS rag_status
FROM (
    SELECT *, (comp_pct - base_pct) * ln(comp_pct / base_pct) AS psi_component,
        sum(psi_component) OVER (PARTITION BY variable, binning) AS psi
    FROM components
)
