"""Compute absorption probabilities of a sparse Markov chain inside a Spark task.

This module is shipped with the task, so it must depend only on NumPy.
"""

import numpy as np

# Indices of the states common to every chain. Channel states are numbered after these.
START, CONVERSION, NO_CONVERSION = range(3)
NEGLIGIBLE_MASS = 1e-30
# Adding less than this fraction of a double to it leaves its value unchanged.
NEGLIGIBLE_SHARE = 2.0**-56


def run(
    moves: np.ndarray, num_states: int, steps: int, removed_state: int = NO_CONVERSION
) -> tuple[float, float]:
    """Return the probability of converting within `steps`, and the probability mass not yet absorbed.

    Mass is absorbed at `CONVERSION`, `NO_CONVERSION` and `removed_state`. `moves` holds the transitions as three rows:
    source states, target states and counts. Each step takes time linear in the number of transitions.
    """
    sources, targets, counts = np.ascontiguousarray(moves)
    transition_probs = counts / np.bincount(sources, counts, num_states)[sources]
    state_probs = np.zeros(num_states)
    conversion_prob = 0.0
    state_probs[START] = 1
    for _ in range(steps):
        state_probs = np.bincount(
            targets, state_probs[sources] * transition_probs, num_states
        )
        conversion_prob += state_probs[CONVERSION]
        state_probs[[CONVERSION, NO_CONVERSION, removed_state]] = 0
        if state_probs.sum() < max(NEGLIGIBLE_MASS, conversion_prob * NEGLIGIBLE_SHARE):
            break
    return conversion_prob, state_probs.sum()
