"""Cheap, overlapping labelling functions that vote on whether a text is prose, and a label model to combine them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

JUNK, ABSTAIN, GOOD = 0, 1, 2

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from
    der die und den von zu das mit sich des auf ist im dem nicht ein eine als für
    de la le et les un une du que qui dans pas est en pour
    el los las del se por con no su para al lo y una
""".encode().split())


class TextMetrics:
    """A text and its words, with the metrics used by the labelling functions. Each metric is between 0 and 1."""

    def __init__(self, data: bytes):
        self.data, self.words = data, data.split()

    def _count(self, characters: str) -> int:
        return len(self.data) - len(self.data.translate(None, characters.encode()))

    def markup(self) -> float:
        return self._count("#*$%&|<>!=_{}[]~^\\") / len(self.data)

    def capitals(self) -> float:
        return self._count(ascii_uppercase) / max(
            self._count(ascii_uppercase + ascii_lowercase), 1
        )

    def figures(self) -> float:
        return self._count(digits) / len(self.data)

    def plain_words(self) -> float:
        words = (
            self.data.translate(None, b".,;:?'\"()-").decode(errors="replace").split()
        )
        return sum(map(str.isalpha, words)) / max(len(words), 1)

    def function_words(self) -> float:
        """Return the number of distinct function words relative to the word count, which is capped at 60."""
        return min(
            len(FUNCTION_WORDS.intersection(self.words)) / min(len(self.words), 60), 1
        )

    def commonest_word(self) -> float:
        return (max(Counter(self.words).values()) - 1) / len(self.words)

    def fresh_pairs(self) -> float:
        return (len(set(zip(self.words, self.words[1:]))) + 1) / len(self.words)

    def pauses(self) -> float:
        """Return the fraction of words that end a clause or sentence."""
        return sum(map(self.data.count, (b". ", b", ", b".\n", b"? "))) / len(
            self.words
        )

    def length(self) -> float:
        return min(len(self.words) / 100, 1)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good or junk when `measure` is at or beyond the `good` or `junk` threshold, and abstains in between."""

    measure: Callable[[TextMetrics], float]
    good: float
    junk: float

    def vote(self, metrics: TextMetrics) -> int:
        if not metrics.words:
            return JUNK
        score = (self.measure(metrics) - self.junk) / (self.good - self.junk)
        return GOOD if score >= 1 else JUNK if score <= 0 else ABSTAIN


LABELLING_FUNCTIONS = (
    LabellingFunction(TextMetrics.markup, good=0.01, junk=0.05),
    LabellingFunction(TextMetrics.capitals, good=0.1, junk=0.5),
    LabellingFunction(TextMetrics.figures, good=0.05, junk=0.3),
    LabellingFunction(TextMetrics.plain_words, good=0.9, junk=0.7),
    LabellingFunction(TextMetrics.function_words, good=0.1, junk=0.02),
    LabellingFunction(TextMetrics.commonest_word, good=0.15, junk=0.3),
    LabellingFunction(TextMetrics.fresh_pairs, good=0.6, junk=0.4),
    LabellingFunction(TextMetrics.pauses, good=0.04, junk=0.01),
    LabellingFunction(TextMetrics.length, good=0.4, junk=0.15),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors and each labelling function's class-conditional vote probabilities (Dawid and Skene 1979).

    `prior` is indexed by class (junk, then good), and `vote_rates` by class, labelling function and vote.
    """

    prior: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-10
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, without ground-truth labels.

        `votes` has one row per vote pattern, and `counts` gives each pattern's frequency. Initialising from a soft
        majority vote determines which class is the good one. Iteration stops when the likelihood no longer improves.
        """
        one_hot_votes = np.eye(3)[votes]
        p_good = ((votes == GOOD).sum(axis=1) + 0.5) / (
            (votes != ABSTAIN).sum(axis=1) + 1
        )
        prev_log_likelihood = -np.inf
        while True:
            weights = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("cp,plv->clv", weights, one_hot_votes) + 0.5
            class_counts = weights.sum(axis=1) + 0.5
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            smoothing = 0.5 * (
                np.log(model.vote_rates).sum() + np.log(model.prior).sum()
            )
            log_likelihood = (
                counts @ np.logaddexp(*model._log_joint(votes)) + smoothing
            ) / max(counts.sum(), 1)
            if log_likelihood - prev_log_likelihood <= tolerance:
                return model
            p_good = model.posterior(votes)
            prev_log_likelihood = log_likelihood

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        log_junk, log_good = self._log_joint(votes)
        return np.exp(log_good - np.logaddexp(log_junk, log_good))

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = self.prior[:, None, None] * self.vote_rates
        return (joint[0, :, JUNK] + joint[1, :, GOOD]) / (
            1 - joint[:, :, ABSTAIN].sum(axis=0)
        )

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        return np.log(self.prior)[:, None] + np.einsum(
            "clv,plv->cp", np.log(self.vote_rates), np.eye(3)[votes]
        )
