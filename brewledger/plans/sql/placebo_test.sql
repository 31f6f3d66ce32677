-- Each relaunch's effect against its placebos.
-- uses: relaunch_estimates
SELECT actual.flavor, actual.log_effect, count(placebo.log_effect) AS placebo_count,
    avg((abs(placebo.log_effect) >= abs(actual.log_effect))::INT) AS p_value,
    100 * stddev_pop(exp(placebo.log_effect) - 1) AS placebo_sd_pct
FROM relaunch_estimates AS actual LEFT JOIN relaunch_estimates AS placebo
    ON placebo.flavor = actual.flavor AND placebo.tried_date <> placebo.switch_date
WHERE actual.tried_date = actual.switch_date GROUP BY ALL
