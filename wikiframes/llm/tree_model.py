"""A tree-structured conditional random field with binary node labels and exact sum-product inference.

The potential between a parent and its child is ``exp(child's label * child's features @ weights[:, parent's label])``.
This captures both the child's own evidence and its dependence on the parent. Roots have a virtual parent labeled 0.
"""

import numpy as np

from wikiframes.llm.arrays import run_start_mask
from wikiframes.llm.optimizer import adam


class Trees:
    """A forest defined by each node's parent index (-1 for roots) and depth. Message passing is vectorized by level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        depth_order = np.argsort(depths, kind="stable")
        self._levels = np.split(
            depth_order, np.flatnonzero(run_start_mask(depths[depth_order]))[1:]
        )

    def edge_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return the joint probabilities P(node=1, parent=0) and P(node=1, parent=1) for each node.

        ``scores`` holds the log potentials of those two cases. A row of the result sums to the node's marginal.
        """
        # The extra last element represents the roots' virtual parent (index -1).
        child_messages = np.zeros(len(scores) + 1)
        marginals = np.zeros(len(scores) + 1)
        for level in reversed(self._levels):
            message = np.logaddexp(0, scores[level] + child_messages[level, None])
            np.add.at(
                child_messages, self.parents[level], message[:, 1] - message[:, 0]
            )

        joint = 0.5 + 0.5 * np.tanh((scores + child_messages[:-1, None]) / 2)
        for level in self._levels:
            parent_marginals = marginals[self.parents[level]]
            joint[level] *= np.column_stack([1 - parent_marginals, parent_marginals])
            marginals[level] = joint[level].sum(axis=1)
        return joint

    def fit(
        self, features: np.ndarray, labels: np.ndarray, steps: int, weight_decay: float
    ) -> np.ndarray:
        """Return the MAP weights for ``labels`` under a Gaussian prior with precision ``weight_decay``."""
        parent_labels = np.append(labels, False)[self.parents]
        observed = np.column_stack([labels & ~parent_labels, labels & parent_labels])
        weights = np.zeros((features.shape[1], 2), np.float32)

        def compute_gradients() -> list[np.ndarray]:
            errors = (self.edge_marginals(features @ weights) - observed).astype(
                np.float32
            )
            return [features.T @ errors + weight_decay * weights]

        adam([weights], compute_gradients, steps, rate=0.2)
        return weights
