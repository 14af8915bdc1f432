SELECT default_id, facility_id, closed_date IS NOT NULL AS is_closed, count(net) AS n_flows,
    coalesce(sum(net), 0) AS net_recovery,
    if(default_date IS NULL, NULL, coalesce(sum(net / 1.05 ^ (greatest(value_date - default_date, 0) / 365)), 0))
        AS discounted_recovery,
    if(isfinite(ead_at_default) AND ead_at_default > 0, 1 - discounted_recovery / ead_at_default, NULL) AS economic_lgd
FROM (SELECT DISTINCT * FROM default_register)
LEFT JOIN (SELECT * FROM {{_flows}} WHERE value_date IS NOT NULL) USING (default_id)
GROUP BY default_id, facility_id, closed_date, default_date, ead_at_default
