SELECT default_id, facility_id IS NOT NULL AS registered, count(*) AS n_flows,
    coalesce(sum(amount) FILTER (flow_type <> 'COST'), 0) AS recovered,
    coalesce(sum(amount) FILTER (flow_type = 'COST'), 0) AS costs, max(value_date) AS last_value_date,
    if(isfinite(ead_at_default) AND ead_at_default > 0, sum(net) / ead_at_default, NULL) AS recovery_rate
FROM {{_flows}} LEFT JOIN (SELECT DISTINCT * FROM default_register) USING (default_id)
GROUP BY default_id, facility_id, ead_at_default
