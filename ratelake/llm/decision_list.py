"""Ordered threshold rules, learned by sequential covering as in IREP (Fürnkranz and Widmer, 1994).

Rules predict the minority class. Each is grown on two thirds of the examples that no earlier rule
covers and pruned on the other third. Training stops when a rule is no better than chance there.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """The predicate `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """A binary classifier that predicts `default` unless all conditions of some rule hold."""

    rules: tuple[Rule, ...]
    default: bool

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression for the text of the first matching rule, or null if none match."""
        case = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(_covers(rule, features), " AND ".join(map(str, rule)))
        return case

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label."""
        return self.reason(features).isNull() == self.default


def learn_decision_list(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> DecisionList:
    """Fit boolean labels of pre-shuffled examples. With no examples, every prediction is true."""
    default = bool(2 * labels.sum() >= len(labels))
    target, rules = labels != default, []
    while target.any():
        # Stratify the split so the growing and pruning sets each get their share of a rare class.
        prune_mask = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
        grown_rule = _grow_rule(_subset(features, ~prune_mask), target[~prune_mask])
        rule = _prune_rule(
            grown_rule, _subset(features, prune_mask), target[prune_mask]
        )
        if not rule:
            break
        rules.append(rule)
        uncovered = ~_covers(rule, features)
        features = _subset(features, uncovered)
        target = target[uncovered]
    return DecisionList(tuple(rules), default)


def _covers(rule: Rule, features: Features) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _subset(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Mapping[str, np.ndarray], target: np.ndarray) -> Rule:
    """Greedily add the best condition until only positives are covered or no gain remains."""
    rule = []
    while condition := _find_best_condition(features, target):
        rule.append(condition)
        covered = condition.holds(features)
        features = _subset(features, covered)
        target = target[covered]
    return tuple(rule)


def _find_best_condition(
    features: Mapping[str, np.ndarray], target: np.ndarray
) -> Condition | None:
    """Search all features and thresholds for the highest FOIL gain, keeping the first on ties."""
    best, best_gain = None, 1e-9
    for name, values in features.items():
        unique_values, inverse = np.unique(values, return_inverse=True)
        thresholds = (unique_values[:-1] + unique_values[1:]) / 2
        count_below = np.cumsum(np.bincount(inverse))[:-1]
        positives_below = np.cumsum(np.bincount(inverse, target))[:-1]
        sides = (False, positives_below, count_below), (
            True,
            target.sum() - positives_below,
            len(target) - count_below,
        )
        for above, positives, coverage in sides:
            gains = positives * np.log(
                np.maximum(positives, 1) / coverage / target.mean()
            )
            gains[thresholds == unique_values[1:]] = 0
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                best = Condition(name, above, float(thresholds[gains.argmax()]))
    return best


def _prune_rule(
    rule: Rule, features: Mapping[str, np.ndarray], target: np.ndarray
) -> Rule:
    """Return the shortest prefix maximizing true minus false positives, or () if none exceeds 0."""
    best, best_score = (), 0
    for length in range(1, len(rule) + 1):
        covered = target[_covers(rule[:length], features)]
        if (score := 2 * covered.sum() - len(covered)) > best_score:
            best, best_score = rule[:length], score
    return best
