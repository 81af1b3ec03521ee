"""Estimate the accuracy of several noisy labellers from their agreement alone.

Votes are assumed conditionally independent given a document's true class, and each labeller has separate
accuracies on good and bad documents. Expectation-maximisation fits these without ground-truth labels. See
Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
"""

from dataclasses import dataclass

import numpy as np

from tallybook.llm.logistic import logit, sigmoid
from tallybook.llm.quality_signals import BAD, GOOD

# Priors: most documents are good, and a heuristic rarely flags a good document but detects only some kinds
# of bad ones. These keep the two classes identifiable in a corpus that contains only one of them.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.5
# Prior strength as a pseudo-count: this many documents plus this fraction of the corpus.
PRIOR_DOCUMENTS, PRIOR_SHARE = 20, 0.02
MAX_ITERATIONS, TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct rows of ``votes``, weighted by their document ``counts``."""
        ones = np.ones(votes.shape[1])
        model = cls(
            PRIOR_GOOD_SHARE,
            PRIOR_ACCURACY_ON_GOOD * ones,
            PRIOR_ACCURACY_ON_BAD * ones,
        )
        prior_strength = PRIOR_DOCUMENTS + PRIOR_SHARE * counts.sum()
        voted_good = votes == GOOD
        voted_bad = votes == BAD

        def estimate_rate(
            count: np.ndarray, total: np.ndarray, prior: float
        ) -> np.ndarray:
            return (count + prior_strength * prior) / (total + prior_strength)

        posterior = model.posterior(votes)
        for _ in range(MAX_ITERATIONS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                float(estimate_rate(good_counts.sum(), counts.sum(), PRIOR_GOOD_SHARE)),
                estimate_rate(
                    good_counts @ voted_good,
                    good_counts @ (voted_good | voted_bad),
                    PRIOR_ACCURACY_ON_GOOD,
                ),
                estimate_rate(
                    bad_counts @ voted_bad,
                    bad_counts @ (voted_good | voted_bad),
                    PRIOR_ACCURACY_ON_BAD,
                ),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of ``votes``."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        return sigmoid(
            logit(self.good_share)
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )
