"""An n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training, and each arc is an observed next word. When a state has no arc for the
next word, its failure arc applies the backoff weight and transitions to the history without its oldest word.

Smoothing uses hierarchical Dirichlet priors (MacKay and Peto, 1995). The prior strength grows with the history
count, because frequent histories have more distinct continuations::

    P(w | h) = (c(hw) + a(h) * P(w | shorter h)) / (c(h) + a(h)),    a(h) = prior * c(h) ** prior_growth

The empty history uses add-one smoothing, with one extra event for all out-of-vocabulary words. Each weight
therefore depends only on the counts of its own n-gram and that n-gram's substrings, so the part of the automaton
reachable from a block of text can be built exactly from the corpus counts of that block's n-grams.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from wikiframes.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask

# End-of-document token. It also serves as the history of a document's first word.
END_TOKEN = 0

_ROOT_STATE = 0
_LANE_STEPS = 128


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a block. ``history`` and ``suffix`` index into the next lower order."""

    keys: np.ndarray
    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    ending_at: np.ndarray


def find_ngrams(
    tokens: np.ndarray, word_keys: np.ndarray, max_order: int
) -> list[NGrams]:
    """Return the distinct n-grams of each order up to ``max_order``.

    ``tokens`` holds indices into ``word_keys`` and ends with ``END_TOKEN``. ``keys`` are stable across blocks.
    ``ending_at`` gives the n-gram ending at each token, or -1 if the token is too close to the document start.
    """
    root = np.full(len(word_keys), _ROOT_STATE)
    orders = [NGrams(word_keys, np.arange(len(word_keys)), root, root, tokens)]
    is_doc_start = np.roll(tokens, 1) == END_TOKEN
    while len(orders) < max_order:
        lower_order = orders[-1]
        histories = np.roll(lower_order.ending_at, 1)
        positions = np.flatnonzero(
            (histories >= 0) & ~(is_doc_start & (len(orders) > 1))
        )
        pairs = histories[positions] * len(word_keys) + tokens[positions]
        sort_order = np.argsort(pairs)
        positions = positions[sort_order]
        is_first = run_start_mask(pairs[sort_order])
        ending_at = np.full(len(tokens), -1)
        ending_at[positions] = np.cumsum(is_first) - 1
        unique_positions = positions[is_first]
        word = tokens[unique_positions]
        history = histories[unique_positions]
        keys = mix64(
            (lower_order.keys[history] + np.uint64(len(orders))) * GOLDEN_RATIO_64
            + word_keys[word]
        )
        orders.append(
            NGrams(
                keys, word, history, lower_order.ending_at[unique_positions], ending_at
            )
        )
    return orders


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. ``events`` is the unigram denominator: training token count + vocabulary size + 1."""

    events: int
    prior: float
    prior_growth: float

    def root_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / self.events

    def prior_of(self, history_counts: np.ndarray) -> np.ndarray:
        return self.prior * history_counts**self.prior_growth


class BackoffAutomaton:
    """A backoff automaton over the n-grams in ``orders`` that have nonzero training ``counts``."""

    def __init__(
        self,
        orders: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        smoothing: Smoothing,
    ):
        self._memory = len(orders) - 1
        self._words = len(orders[0].keys)
        labels, weights, targets = [], [], []
        failures = [np.array([_ROOT_STATE])]
        failure_weights = [np.zeros(1)]
        state_count = 1
        next_states = np.array([_ROOT_STATE])
        lower_counts = None
        for order, (ngrams, count) in enumerate(
            zip(orders, counts, strict=True), start=1
        ):
            if order == 1:
                arcs = np.arange(len(count))
                probs = smoothing.root_probability(count)
            else:
                arcs = np.flatnonzero(count)
                lower_probs = probs
                probs = np.zeros(len(count))
                history_counts = lower_counts[ngrams.history[arcs]]
                prior = smoothing.prior_of(history_counts)
                probs[arcs] = (
                    count[arcs] + prior * lower_probs[ngrams.suffix[arcs]]
                ) / (history_counts + prior)
            labels.append(
                next_states[ngrams.history[arcs]] * self._words + ngrams.word[arcs]
            )
            weights.append(np.log10(probs[arcs]))

            # An n-gram that is not itself a state shares the target state of its longest suffix.
            next_states = next_states[ngrams.suffix]
            lower_counts = count
            if order < len(orders):
                states = np.flatnonzero(
                    (count > 0) & ((ngrams.word != END_TOKEN) | (order == 1))
                )
                prior = smoothing.prior_of(count[states])
                failures.append(next_states[states])
                failure_weights.append(np.log10(prior / (count[states] + prior)))
                next_states[states] = state_count + np.arange(len(states))
                state_count += len(states)
            targets.append(next_states[arcs])

        self._arcs = pd.Index(np.concatenate(labels))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and the words' log10 probabilities."""
        arcs = self._arcs.get_indexer(states * self._words + words)
        next_states = self._targets[arcs]
        weights = self._weights[arcs]
        missing = np.flatnonzero(arcs < 0)
        if len(missing):
            next_states[missing], lower_weights = self.step(
                self._failures[states[missing]], words[missing]
            )
            weights[missing] = self._failure_weights[states[missing]] + lower_weights
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its left context.

        The state depends only on the last few words, so the tokens are split into lanes that advance in lockstep.
        Each lane warms up on the preceding words to reach the same state as a sequential pass.
        """
        starts = np.arange(0, len(tokens), _LANE_STEPS)
        states = np.full(len(starts), _ROOT_STATE)
        weights = np.empty((len(starts), _LANE_STEPS))
        for offset in range(-self._memory, 0):
            states, _ = self.step(states, tokens.take(starts + offset, mode="wrap"))
        for offset in range(min(_LANE_STEPS, len(tokens))):
            states, weights[:, offset] = self.step(
                states, tokens.take(starts + offset, mode="clip")
            )
        return weights.reshape(-1)[: len(tokens)]
