SELECT facility_id, obs_date, record_id, customer_id,
    nullif(upper(trim(segment, ' ')), '') AS segment,
    nullif(upper(trim(industry, ' ')), '') AS industry,
    nullif(upper(trim(region, ' ')), '') AS region,
    if(s.predicted_pd <= 1, greatest(s.predicted_pd, 0.0003), NULL) AS predicted_pd,
    coalesce(s.predicted_pd < 0.0003, false) AS pd_floored,
    default_12m, n_versions
FROM {{_current_snapshots}} s
