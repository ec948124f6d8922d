"""Fit a decision tree on a small dataset and evaluate it as a Spark column expression."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    """An internal node that routes rows with ``feature <= threshold`` to ``low``. Leaves are boolean predictions."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: Sequence[str], values: np.ndarray, labels: np.ndarray, max_depth: int
) -> Tree:
    """Fit a tree whose splits minimise the description length of the labels plus the threshold, as in C4.5.

    The threshold penalty prevents high-cardinality features from being selected by chance. Ties are broken in favour
    of the earlier feature and the lower threshold.
    """
    best_split, n_rows = None, len(labels)
    for feature_index in (
        range(len(features)) if max_depth and 0 < labels.sum() < n_rows else ()
    ):
        order = np.argsort(values[:, feature_index], kind="stable")
        sorted_values = values[order, feature_index]
        low_counts = np.arange(1, n_rows)
        low_positives = np.cumsum(labels[order])[:-1]
        if (candidates := np.flatnonzero(sorted_values[:-1] < sorted_values[1:])).size:
            costs = (
                _bits(low_positives, low_counts)
                + _bits(labels.sum() - low_positives, n_rows - low_counts)
                + np.log2(candidates.size)
            )
            index = candidates[np.argmin(costs[candidates])]
            if best_split is None or costs[index] < best_split[0]:
                best_split = (
                    costs[index],
                    feature_index,
                    float(sorted_values[index] + sorted_values[index + 1]) / 2,
                )
    if best_split is None:
        return bool(2 * labels.sum() >= n_rows)

    _, feature_index, threshold = best_split
    is_low = values[:, feature_index] <= threshold
    low, high = (
        fit_tree(features, values[mask], labels[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(features[feature_index], threshold, low, high)


def predict_with_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as an expression over the given feature columns."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict_with_tree(tree.low, features)).otherwise(
        predict_with_tree(tree.high, features)
    )


def _bits(n_positive: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    """Return the total entropy in bits of ``n_rows`` labels, of which ``n_positive`` are true."""
    return sum(
        count * np.log2(n_rows / np.maximum(count, 1))
        for count in (n_positive, n_rows - n_positive)
    )
