"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

type Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features):
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def holds(self, features: Features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts with the first matching rule, or `default` if no rule matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        return self._first(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if no rule matches."""
        return self._first(
            features, [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _first(
        self, features: Mapping[str, Column], outcomes: Sequence, fallback: Column
    ) -> Column:
        if not self.rules:
            return fallback
        first_branch, *other_branches = (
            (rule.holds(features), outcome)
            for rule, outcome in zip(self.rules, outcomes)
        )
        return reduce(
            lambda acc, branch: acc.when(*branch), other_branches, F.when(*first_branch)
        ).otherwise(fallback)


def learn_decision_list(
    features: Mapping[str, np.ndarray], labels: np.ndarray, min_support: int = 3
) -> DecisionList:
    """Learn rules for the minority class. The default is the majority class, or True for a tie or empty input.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
    Training stops at the first rule with fewer than `min_support` correct predictions, or with at most 50%
    precision on either the growing or the pruning set. Row order should be independent of the labels.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target, uncovered = labels != default, np.ones(len(labels), bool)
    in_pruning_set = (
        np.where(is_target, is_target.cumsum(), (~is_target).cumsum()) % 3 == 0
    )
    rules = []
    while conditions := _grow_rule(features, is_target, uncovered & ~in_pruning_set):
        candidates = [
            Rule(conditions[:length], not default)
            for length in range(1, len(conditions) + 1)
        ]
        rule = max(
            candidates,
            key=lambda rule: _score_rule(
                is_target[rule.holds(features) & uncovered & in_pruning_set]
            ),
        )
        covered = rule.holds(features) & uncovered
        hits_by_set = (
            is_target[covered & in_pruning_set],
            is_target[covered & ~in_pruning_set],
        )
        if (
            is_target[covered].sum() < min_support
            or min(map(_score_rule, hits_by_set)) <= 0
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules), default)


def _score_rule(hits: np.ndarray) -> int:
    """Return the number of correct predictions minus the number of incorrect ones."""
    return 2 * int(hits.sum()) - len(hits)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only target-class rows are covered or no gain is positive."""
    conditions = []
    while is_target[covered].any() and not is_target[covered].all():
        splits = [
            _find_best_split(name, above, values[covered], is_target[covered])
            for name, values in features.items()
            for above in (True, False)
            if np.ptp(values[covered]) > 0
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return tuple(conditions)


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the information gain, tie-breaking margin and condition of a feature's best split."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    row_counts = np.bincount(value_indices).cumsum()[:-1]
    positive_counts = np.bincount(value_indices, is_target).cumsum()[:-1]
    if above:
        row_counts = len(is_target) - row_counts
        positive_counts = is_target.sum() - positive_counts
    gains = positive_counts * np.log2(
        np.maximum(positive_counts, 1) / row_counts / is_target.mean()
    )
    best_index = int(gains.argmax())
    low = unique_values[best_index]
    high = unique_values[best_index + 1]
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return (
        float(gains[best_index]),
        float((high - low) / values.std()),
        Condition(feature, above, float(threshold)),
    )
