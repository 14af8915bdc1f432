-- The portfolio with NaN and infinity turned into null.
SELECT * REPLACE (
    if(isfinite(predicted_pd), predicted_pd, NULL) AS predicted_pd,
    if(isfinite(predicted_lgd), predicted_lgd, NULL) AS predicted_lgd,
    if(isfinite(realized_lgd), realized_lgd, NULL) AS realized_lgd,
    if(isfinite(credit_limit), credit_limit, NULL) AS credit_limit,
    if(isfinite(current_drawn), current_drawn, NULL) AS current_drawn,
    if(isfinite(predicted_ccf), predicted_ccf, NULL) AS predicted_ccf,
    if(isfinite(ead_at_default), ead_at_default, NULL) AS ead_at_default,
    if(isfinite(pd_post_override), pd_post_override, NULL) AS pd_post_override
), year(obs_date)::INT AS obs_year
FROM raw_portfolio
