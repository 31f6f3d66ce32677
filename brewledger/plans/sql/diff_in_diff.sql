-- Each relaunch's effect with a Poisson interval.
-- uses: relaunch_estimates
SELECT * EXCLUDE (tried_date),
    CASE WHEN log_effect IS NOT NULL
        THEN sqrt(1 / treated_pre + 1 / treated_post + 1 / control_pre + 1 / control_post) END AS std_error,
    100 * (exp(log_effect) - 1) AS effect_pct, 100 * (exp(log_effect - 1.96 * std_error) - 1) AS low_pct,
    100 * (exp(log_effect + 1.96 * std_error) - 1) AS high_pct
FROM relaunch_estimates WHERE tried_date = switch_date
