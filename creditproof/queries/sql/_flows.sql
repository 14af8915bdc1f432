-- Each booking that moved money, once.
SELECT DISTINCT *, if(flow_type = 'COST', -amount, amount) AS net
FROM workout_cashflows
WHERE isfinite(amount) AND flow_type IN ('PAYMENT', 'COLLATERAL', 'COST') AND default_id IS NOT NULL
