"""Ordered threshold rules learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the examples, adding one condition at a time by information
gain, and pruned on the remaining third (Fuernkranz and Widmer, 1994). The examples it covers are
then removed, and the next rule is learned from the rest.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

# Stop after this many consecutive random splits fail to produce an acceptable rule.
_MAX_ATTEMPTS = 3


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, features: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE expression that returns the text of the first matching rule, or null."""
    empty_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, empty_case
    )


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive examples (true ``labels``).

    A rule must cover at least ``min_support`` new positives per condition, and reach
    ``min_precision`` both on all newly covered examples and on their held-out subset.
    """
    rng = np.random.default_rng(seed)
    rules = []
    remaining = np.ones(len(labels), bool)
    failures = 0
    while failures < _MAX_ATTEMPTS and np.any(labels & remaining):
        held_out = remaining & (rng.random(len(labels)) < 1 / 3)
        conditions = _grow_rule(features, labels, remaining & ~held_out)
        failures += 1
        if not conditions:
            continue
        rule = _prune_rule(conditions, features, labels, held_out)
        covered = rule.holds(features) & remaining
        is_precise = all(
            np.sum(labels & mask) >= min_precision * np.sum(mask)
            for mask in (covered, covered & held_out)
        )
        if is_precise and np.sum(labels & covered) >= max(min_support, 1) * len(
            rule.conditions
        ):
            rules.append(rule)
            remaining, failures = remaining & ~covered, 0
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until the rule covers only positives or no condition has any gain."""
    conditions = []
    while 0 < np.sum(labels & mask) < np.sum(mask):
        candidates = [
            _find_best_threshold(name, above, values[mask], labels[mask])
            for name, values in features.items()
            if np.ptp(values[mask]) > 0
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 1e-9:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, relative margin and condition of the best split."""
    distinct, inverse = np.unique(values, return_inverse=True)
    covered = np.cumsum(np.bincount(inverse))[:-1]
    positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    if above:
        covered = len(values) - covered
        positives = labels.sum() - positives
    gains = positives * np.log2(np.maximum(positives, 1) / covered / labels.mean())
    low, high = distinct[gains.argmax() :][:2]
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return (
        gains.max(),
        (high - low) / np.ptp(values),
        Condition(name, above, float(threshold)),
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the conditions that minimises errors on the selected rows."""
    prefixes = [Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))]
    return min(
        prefixes, key=lambda rule: np.sum((rule.holds(features) != labels) & mask)
    )
