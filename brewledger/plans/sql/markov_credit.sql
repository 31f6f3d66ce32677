-- Each channel's removal effect.
-- uses: markov_removals
SELECT * EXCLUDE (chain) FROM markov_removals WHERE chain = 'all'
