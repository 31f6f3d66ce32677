-- Each chain's chance of converting within 500 steps, whole and without each channel.
-- uses: markov_chains
WITH RECURSIVE walk (chain, removed, step, state, mass) AS (
    SELECT DISTINCT chain, from_state, 0, '(start)', 1::DOUBLE FROM markov_chains
    UNION ALL
    SELECT walk.chain, removed, step + 1, to_state, sum(mass * probability)
    FROM walk JOIN markov_chains AS edge ON edge.chain = walk.chain AND from_state = state
    WHERE step < 500 AND (state <> removed OR step = 0) AND mass > 1e-20
    GROUP BY walk.chain, removed, step, to_state
), outcomes AS (
    SELECT chain, removed AS channel, sum(if(state = '(conversion)', mass, 0)) AS removed_probability
    FROM walk GROUP BY ALL
), effects AS (
    SELECT chain, channel,
        max(removed_probability) FILTER (channel = '(start)') OVER (PARTITION BY chain) AS base_probability,
        removed_probability, 1 - removed_probability / nullif(base_probability, 0) AS removal_effect
    FROM outcomes QUALIFY channel <> '(start)'
)
SELECT *, 100 * removal_effect / nullif(sum(removal_effect) OVER (PARTITION BY chain), 0) AS credit_pct FROM effects
