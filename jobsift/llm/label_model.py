"""A label model that estimates rule accuracies from rule agreement, without ground-truth labels.

Each document has a latent class, good or bad, and rules are conditionally independent given that
class (Dawid and Skene, 1979). Each rule has a sensitivity (how often it votes on documents of its
target class) and a specificity (how often it abstains on the rest). Expectation-maximisation (EM)
needs only the count of each vote pattern, so its input size depends on the number of rules rather
than the corpus size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import exp

GOOD, ABSTAIN, BAD = 1, 0, -1

Votes = tuple[int, ...]


class RuleAccuracy(NamedTuple):
    """The sensitivity and specificity of a rule that votes for the class ``vote``."""

    vote: int
    sensitivity: float
    specificity: float

    def evidence(self, observed_vote: int | Column):
        """Return the contribution of a vote or abstention to the log-odds of a good document."""
        vote_log_ratio = math.log(self.sensitivity / (1 - self.specificity))
        abstain_log_ratio = math.log((1 - self.sensitivity) / self.specificity)
        return self.vote * abstain_log_ratio + observed_vote * (
            vote_log_ratio - abstain_log_ratio
        )


# The priors assume that a BAD rule detects one kind of low-quality text with few false positives,
# and that a GOOD rule matches most good text. They are applied as pseudo-counts that scale with the
# corpus, so that a clean corpus is not forced into two classes at any size.
_PRIORS = {BAD: RuleAccuracy(BAD, 0.3, 0.99), GOOD: RuleAccuracy(GOOD, 0.9, 0.9)}
_PRIOR_GOOD_SHARE = 0.8
_IMAGINED_DOCUMENTS, _IMAGINED_SHARE = 10, 0.02

_ITERATIONS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and the accuracy of each rule."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    @classmethod
    def fit(
        cls, counts: Mapping[Votes, int], rule_votes: Sequence[int]
    ) -> "LabelModel":
        """Fit the model with EM from the document count of each vote pattern."""
        pattern_counts = sorted(counts.items())
        model = cls(_PRIOR_GOOD_SHARE, tuple(_PRIORS[vote] for vote in rule_votes))
        for _ in range(_ITERATIONS):
            previous = model
            model = model._improved(pattern_counts)
            if math.dist(previous._parameters, model._parameters) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        return 1 / (1 + exp(-self._log_odds(votes)))

    @property
    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *chain.from_iterable(self.accuracies)

    def _log_odds(self, votes: Votes | Sequence[Column]):
        evidence = (
            accuracy.evidence(votes[rule_index])
            for rule_index, accuracy in enumerate(self.accuracies)
        )
        return sum(evidence, math.log(self.good_share / (1 - self.good_share)))

    def _improved(self, pattern_counts: Sequence[tuple[Votes, int]]) -> "LabelModel":
        """Run one EM step: compute expected class counts per pattern, then the MAP parameters."""
        good_counts = {
            votes: n / (1 + math.exp(-self._log_odds(votes)))
            for votes, n in pattern_counts
        }
        expected_counts = {
            GOOD: good_counts,
            BAD: {votes: n - good_counts[votes] for votes, n in pattern_counts},
        }
        num_docs = sum(n for _, n in pattern_counts)
        pseudo_count = _IMAGINED_DOCUMENTS + _IMAGINED_SHARE * num_docs

        def smoothed_rate(
            label: int, rule_index: int, observed_vote: int, prior: float
        ) -> float:
            matches = sum(
                n
                for votes, n in expected_counts[label].items()
                if votes[rule_index] == observed_vote
            )
            return (matches + prior * pseudo_count) / (
                sum(expected_counts[label].values()) + pseudo_count
            )

        accuracies = (
            RuleAccuracy(
                vote,
                sensitivity=smoothed_rate(
                    vote, rule_index, vote, _PRIORS[vote].sensitivity
                ),
                specificity=smoothed_rate(
                    -vote, rule_index, ABSTAIN, _PRIORS[vote].specificity
                ),
            )
            for rule_index, (vote, _, _) in enumerate(self.accuracies)
        )
        good_share = (sum(good_counts.values()) + _PRIOR_GOOD_SHARE * pseudo_count) / (
            num_docs + pseudo_count
        )
        return LabelModel(good_share, tuple(accuracies))
