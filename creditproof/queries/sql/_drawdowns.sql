-- Defaults with some limit left, and their realized CCF and exposures.
SELECT *,
    credit_limit - current_drawn AS undrawn,
    if(ead_at_default IS NULL, NULL, least(greatest((ead_at_default - current_drawn) / undrawn, 0), 1.5))
        AS realized_ccf,
    current_drawn + undrawn * predicted_ccf AS ead_predicted,
    current_drawn + undrawn * realized_ccf AS ead_realized
FROM {{_portfolio}}
WHERE default_12m = 1 AND credit_limit - current_drawn > 0
