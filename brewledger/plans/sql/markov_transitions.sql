-- The chain of all journeys.
-- uses: markov_chains
SELECT * EXCLUDE (chain) FROM markov_chains WHERE chain = 'all'
