"""Learn how far to trust each voter from agreement alone, without labels.

The model is that of Dawid and Skene (1979). A document is good or junk, and voters err independently
given that. Each voter has two accuracies, since a rule that looks for one kind of junk is nearly
always right about good text and often wrong about junk. An abstention says nothing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, JUNK = 1, 0, -1

# What is believed before any vote is seen. It also keeps the two classes from swapping their meaning.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.995
_PRIOR_ACCURACY_ON_JUNK = 0.25
# The belief weighs as much as this many documents plus this share of the corpus.
_PRIOR_DOCUMENTS = 20
_PRIOR_SHARE = 0.02
_TOLERANCE = 1e-9

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each voter is right when it votes on good ones and on junk."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_junk: tuple[float, ...]

    @classmethod
    def fit(cls, counts: Mapping[Votes, int], n_voters: int) -> LabelModel:
        """Expectation-maximisation over the number of documents with each pattern of votes."""
        patterns = sorted(counts.items())
        model = cls(
            _PRIOR_GOOD_SHARE,
            (_PRIOR_ACCURACY_ON_GOOD,) * n_voters,
            (_PRIOR_ACCURACY_ON_JUNK,) * n_voters,
        )
        while True:
            earlier, model = model, model._improved(patterns)
            if math.dist(earlier._parameters(), model._parameters()) < _TOLERANCE:
                return model

    def probability(self, votes: Votes) -> float:
        """The posterior probability that a document with these votes is good."""
        log_odds = self._prior_log_odds() + sum(
            self._evidence(voter, vote) for voter, vote in enumerate(votes)
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2)

    def probability_column(self, votes: Sequence[Column]) -> Column:
        """``probability`` as an expression."""
        log_odds = F.lit(self._prior_log_odds())
        for voter, vote in enumerate(votes):
            log_odds += F.lit(
                [self._evidence(voter, choice) for choice in (JUNK, ABSTAIN, GOOD)]
            )[vote - JUNK]
        return 1 / (1 + F.exp(-log_odds))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_junk

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, voter: int, vote: int) -> float:
        if vote == ABSTAIN:
            return 0.0
        on_good = self.accuracy_on_good[voter]
        on_junk = self.accuracy_on_junk[voter]
        return math.log(
            on_good / (1 - on_junk) if vote == GOOD else (1 - on_good) / on_junk
        )

    def _improved(self, patterns: list[tuple[Votes, int]]) -> LabelModel:
        good = [(votes, count * self.probability(votes)) for votes, count in patterns]
        junk = [
            (votes, count - weight)
            for (votes, count), (_, weight) in zip(patterns, good, strict=True)
        ]
        n_documents = sum(count for _, count in patterns)
        belief = _PRIOR_DOCUMENTS + _PRIOR_SHARE * n_documents

        def accuracies(
            members: list[tuple[Votes, float]], truth: int, prior: float
        ) -> tuple[float, ...]:
            return tuple(
                (
                    prior * belief
                    + sum(weight for votes, weight in members if votes[voter] == truth)
                )
                / (
                    belief
                    + sum(
                        weight for votes, weight in members if votes[voter] != ABSTAIN
                    )
                )
                for voter in range(len(self.accuracy_on_good))
            )

        return LabelModel(
            (_PRIOR_GOOD_SHARE * belief + sum(weight for _, weight in good))
            / (belief + n_documents),
            accuracies(good, GOOD, _PRIOR_ACCURACY_ON_GOOD),
            accuracies(junk, JUNK, _PRIOR_ACCURACY_ON_JUNK),
        )
