SELECT record_id, segment, predicted_pd,
    if(predicted_pd IS NULL, NULL, floor(
        5 * (rank() OVER whole + count(*) OVER whole) / (count(predicted_pd) OVER () + 1)
    ))::INT AS decile,
    if(predicted_pd IS NULL, NULL, floor(
        5 * (rank() OVER own + count(*) OVER own) / (count(predicted_pd) OVER (PARTITION BY segment) + 1)
    ))::INT AS segment_decile
FROM {{_portfolio}}
WINDOW whole AS (ORDER BY predicted_pd NULLS LAST), own AS (PARTITION BY segment ORDER BY predicted_pd NULLS LAST)
