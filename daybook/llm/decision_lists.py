"""Decision lists of row rejection rules, learned by sequential covering.

Training uses incremental reduced-error pruning (Fürnkranz and Widmer 1994, Cohen 1995). Each rule
is grown on two thirds of the examples and pruned on the held-out third. The examples it covers are
then removed, and the next rule is learned from the remainder.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from daybook.functions.predicates import all_of

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate `feature > threshold` if `above` is true, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its support and precision on held-out examples."""

    conditions: tuple[Condition, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first matching rule, or accepted if none match."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a `CASE` expression that returns the first matching rule as text, or null."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                all_of([c.holds(features) for c in rule.conditions]), str(rule)
            )
        return case_expr

    def to_json(self) -> str:
        """Serialize the rules to JSON for review, editing and version control."""
        return json.dumps(asdict(self)["rules"], indent=2)

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        rules = []
        for rule in json.loads(text):
            conditions = tuple(Condition(**fields) for fields in rule.pop("conditions"))
            rules.append(Rule(conditions, **rule))
        return cls(tuple(rules))


def learn_decision_list(
    features: Features,
    is_rejected: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the examples flagged by `is_rejected`.

    Training stops when a rule falls below `min_support` or `min_precision` on held-out examples.
    The decision list is empty unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules = []
    uncovered = np.ones(len(is_rejected), bool)
    while True:
        held_out = np.zeros(len(is_rejected), bool)
        for class_mask in (is_rejected, ~is_rejected):
            held_out[rng.permutation(np.flatnonzero(uncovered & class_mask))[::3]] = (
                True
            )
        conditions = _grow_rule(features, is_rejected, uncovered & ~held_out)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, is_rejected, held_out)
        if rule.support < min_support or rule.precision < min_precision:
            break
        rules.append(rule)
        uncovered &= ~np.logical_and.reduce(
            [c.holds(features) for c in rule.conditions]
        )
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Features, is_rejected: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no accepted example is covered."""
    conditions = []
    while 0 < is_rejected[covered].sum() < covered.sum():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], is_rejected[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_rejected: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the midpoint split with the highest FOIL gain for each comparison direction."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(is_rejected[order])
    cut_points = np.flatnonzero(np.diff(values) > 1e-9)
    if not len(cut_points):
        return []
    counts_by_direction = {
        False: (cum_positives[cut_points], cut_points + 1),
        True: (
            cum_positives[-1] - cum_positives[cut_points],
            len(values) - cut_points - 1,
        ),
    }
    splits = []
    for above, (positives, count) in counts_by_direction.items():
        gains = positives * np.log2(
            np.maximum(positives, 1) / count / is_rejected.mean()
        )
        best_cut = cut_points[gains.argmax()]
        splits.append(
            (
                gains.max(),
                Condition(name, above, float(values[best_cut : best_cut + 2].mean())),
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_rejected: np.ndarray,
    covered: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on held-out examples."""
    best_rule, best_score = None, -1.0
    for length, condition in enumerate(conditions, 1):
        covered = covered & condition.holds(features)
        support = int(covered.sum())
        positives = int(is_rejected[covered].sum())
        if (score := (positives + 1) / (support + 2)) > best_score:
            best_rule = Rule(
                tuple(conditions[:length]), support, positives / max(support, 1)
            )
            best_score = score
    return best_rule
