"""Decision lists, learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned to the
prefix that scores best on the held-out third. The examples that it covers are then removed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: ``statistic > value`` if ``above``, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        feature = features[self.statistic]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that predicts ``label``."""

    thresholds: tuple[Threshold, ...]
    label: int

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts the label of the first matching rule, or ``default`` if none matches."""

    rules: tuple[Rule, ...]
    default: int

    def label(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label as a single ``CASE WHEN`` over the feature expressions."""
        return self._case(
            features, [rule.label for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if the default applies."""
        return self._case(
            features, [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _case(
        self,
        features: Mapping[str, Column],
        outcomes: Sequence[int | str],
        otherwise: Column,
    ) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(rule.holds(features), outcome)
        return case_expr.otherwise(otherwise)

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"WHEN {rule} THEN {rule.label}" for rule in self.rules),
                f"ELSE {self.default}",
            ]
        )


def learn_decision_list(
    examples: pd.DataFrame, default: int, min_support: int = 2, seed: int = 0
) -> DecisionList:
    """Learn rules for every ``label`` except the default, rarest first. All other columns are features.

    Rules are added for a label until the next one would have fewer than ``min_support`` true positives,
    or no more true than false positives. Empty input yields a list with only the default.
    """
    rng, rules = np.random.default_rng(seed), []
    label_counts = (
        examples["label"].value_counts().sort_index().sort_values(kind="stable")
    )
    for label in label_counts.index.drop(default, errors="ignore").tolist():
        while rule := _learn_next_rule(
            examples.sample(frac=1, random_state=rng), label, min_support
        ):
            rules.append(rule)
            examples = examples[~rule.holds(examples)]
    return DecisionList(tuple(rules), default)


def _learn_next_rule(
    shuffled: pd.DataFrame, label: int, min_support: int
) -> Rule | None:
    is_holdout = shuffled.groupby("label").cumcount() % 3 == 2
    thresholds = _grow_rule(shuffled[~is_holdout], label)
    if not thresholds:
        return None
    prefixes = [
        Rule(thresholds[:length], label) for length in range(1, len(thresholds) + 1)
    ]
    holdout = shuffled[is_holdout]
    rule = max(
        prefixes,
        key=lambda prefix: (
            _score_rule(prefix, holdout),
            _score_rule(prefix, shuffled),
        ),
    )
    true_positives = (shuffled["label"][rule.holds(shuffled)] == label).sum()
    return (
        rule
        if true_positives >= min_support
        and _score_rule(rule, holdout) >= 0
        and _score_rule(rule, shuffled) > 0
        else None
    )


def _score_rule(rule: Rule, examples: pd.DataFrame) -> float:
    """Return true minus false positives as a fraction of covered examples, smoothed towards 0 for low coverage."""
    is_correct = examples["label"][rule.holds(examples)] == rule.label
    return (2 * is_correct.sum() - len(is_correct)) / (len(is_correct) + 2)


def _grow_rule(examples: pd.DataFrame, label: int) -> tuple[Threshold, ...]:
    thresholds = []
    while threshold := _best_threshold(
        examples.drop(columns="label"), (examples["label"] == label).to_numpy()
    ):
        thresholds.append(threshold)
        examples = examples[threshold.holds(examples)]
    return tuple(thresholds)


def _best_threshold(
    features: pd.DataFrame, is_positive: np.ndarray
) -> Threshold | None:
    """Return the best split across all features, or None if no split has positive information gain.

    The highest-gain split of each feature and direction is re-scored with every example shifted towards the wrong
    side by the negatives' interquartile range. This favours wide margins over splits that barely separate the classes.
    """
    if is_positive.all() or not is_positive.any():
        return None
    candidates = {}
    for name, sign in product(features, (1, -1)):
        values = sign * features[name].to_numpy()
        positives = np.sort(values[is_positive])
        negatives = np.sort(values[~is_positive])
        unique_values = np.unique(values)
        splits = (unique_values[1:] + unique_values[:-1]) / 2
        gains = _information_gain_above(splits, positives, negatives)
        if gains.max(initial=0) > 1e-9:
            best_split = splits[gains.argmax()]
            iqr = np.subtract(*np.percentile(negatives, [75, 25]))
            robust_gain = _information_gain_above(
                best_split, positives - iqr, negatives + iqr
            )
            candidates[Threshold(name, sign > 0, float(sign * best_split))] = (
                max(robust_gain, 0),
                gains.max(),
            )
    return max(candidates, key=candidates.get, default=None)


def _information_gain_above(
    splits: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Return each split's FOIL information gain: the number of positives above it times log2 of the precision lift."""
    true_positives, false_positives = (
        len(values) - np.searchsorted(values, splits, "right")
        for values in (positives, negatives)
    )
    precision = np.maximum(true_positives, 1) / np.maximum(
        true_positives + false_positives, 1
    )
    return true_positives * np.log2(
        precision * (len(positives) + len(negatives)) / len(positives)
    )
