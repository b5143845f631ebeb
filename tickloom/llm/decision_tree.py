"""A binary classification tree for small training sets, stored as arrays for inference on executors."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """Node ``i`` routes a sample to ``children[i, 1]`` if its ``feature[i]`` exceeds ``threshold[i]``, otherwise to
    ``children[i, 0]``. Leaves point to themselves, and ``positive`` holds each node's majority class.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    positive: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        max_depth: int = 8,
        min_leaf: int = 3,
    ) -> "DecisionTree":
        """Fit a tree by greedily minimising Gini impurity. Ties are broken by lowest feature index."""
        nodes, queue = [], [(np.arange(len(labels)), 0)]
        for indices, depth in queue:
            split = (
                _find_best_split(samples[indices], labels[indices], min_leaf)
                if depth < max_depth
                else None
            )
            children = (
                (len(queue), len(queue) + 1) if split else (len(nodes), len(nodes))
            )
            feature, threshold = split or (0, 0.0)
            nodes.append(
                (
                    feature,
                    threshold,
                    children,
                    2 * labels[indices].sum() >= len(indices),
                )
            )
            if split:
                right_mask = samples[indices, feature] > threshold
                queue += [
                    (indices[~right_mask], depth + 1),
                    (indices[right_mask], depth + 1),
                ]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the class of each sample."""
        indices = np.arange(len(samples))
        node = np.zeros(len(samples), int)
        while True:
            child = self.children[
                node,
                (samples[indices, self.feature[node]] > self.threshold[node]).astype(
                    int
                ),
            ]
            if np.array_equal(child, node):
                return self.positive[node]
            node = child


def _find_best_split(
    samples: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    count, positives = len(labels), labels.sum()
    if count < 2 * min_leaf or positives in (0, count):
        return None
    order = np.argsort(samples.T, axis=1)
    values = np.take_along_axis(samples.T, order, axis=1)
    n_left = np.arange(1, count)
    left_positives = np.cumsum(labels[order], axis=1)[:, :-1]
    impurity = _gini_impurity(left_positives, n_left) + _gini_impurity(
        positives - left_positives, count - n_left
    )
    impurity[
        (values[:, :-1] == values[:, 1:])
        | (n_left < min_leaf)
        | (count - n_left < min_leaf)
    ] = np.inf
    feature, split_index = np.unravel_index(np.argmin(impurity), impurity.shape)
    if impurity[feature, split_index] >= _gini_impurity(positives, count):
        return None
    return int(feature), float(values[feature, split_index : split_index + 2].mean())


def _gini_impurity(positives: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return positives * (count - positives) / count
