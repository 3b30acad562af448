"""A small decision tree classifier, trained in memory and evaluated as a Spark expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

type Tree = Split | bool


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    low: Tree
    high: Tree


def learn_decision_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int = 6,
    min_samples_leaf: int = 2,
) -> Tree:
    """Fit a tree using the C4.5 gain ratio. Ties go to the earlier feature; tied or empty leaves predict False."""
    splits = [
        (*split, name)
        for name, values in features.items()
        if (split := _find_best_split(values, labels, min_samples_leaf))
    ]
    if not max_depth or not splits:
        return bool(2 * labels.sum() > len(labels))
    _, threshold, name = max(splits, key=lambda split: split[0])
    low, high = (
        learn_decision_tree(
            {key: values[mask] for key, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_samples_leaf,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    return low if low == high else Split(name, threshold, low, high)


def classify(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    low = classify(tree.low, features)
    high = classify(tree.high, features)
    return F.when(features[tree.feature] <= tree.threshold, low).otherwise(high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float] | None:
    """Return the best split's gain ratio and threshold, or None unless its gain exceeds the threshold's MDL cost."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    row_counts = np.bincount(value_indices).cumsum()[:-1]
    positive_counts = np.bincount(value_indices, labels).cumsum()[:-1]
    candidates = np.flatnonzero(
        np.minimum(row_counts, len(labels) - row_counts) >= min_samples_leaf
    )
    if not len(candidates):
        return None
    child_entropy = _entropy_bits(positive_counts, row_counts) + _entropy_bits(
        labels.sum() - positive_counts, len(labels) - row_counts
    )
    best_index = candidates[child_entropy[candidates].argmin()]
    gain = (
        _entropy_bits(labels.sum(), len(labels))
        - child_entropy[best_index]
        - np.log2(len(candidates))
    )
    if gain <= 1:
        return None
    return (
        float(gain / _entropy_bits(row_counts[best_index], len(labels))),
        float(unique_values[best_index] + unique_values[best_index + 1]) / 2,
    )


def _entropy_bits(positive_counts: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Return the total binary entropy in bits (per-row entropy times the row count)."""
    return -sum(
        count * np.log2(np.maximum(count, 1) / row_counts)
        for count in (positive_counts, row_counts - positive_counts)
    )
