SELECT scenario, segment, obs_year, count(*) AS n_obs, sum(predicted_pd * lgd * ead) AS base_loss,
    sum(
        least(1, predicted_pd * if(isfinite(pd_multiplier), pd_multiplier, 1))
        * (1 - (1 - lgd) * (1 - if(isfinite(recovery_haircut), recovery_haircut, 0)))
        * (current_drawn + undrawn * least(greatest(predicted_ccf + if(isfinite(ccf_add_on), ccf_add_on, 0), 0), 1.5))
    ) AS stressed_loss
FROM {{_exposures}} JOIN stress_scenarios USING (segment)
GROUP BY scenario, segment, obs_year
