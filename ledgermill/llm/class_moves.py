"""Likelihood gains from reassigning words between the classes of a class bigram model.

The log-likelihood is the sum of ``n log n`` over class bigram counts, minus twice the same sum over
class counts. A word outside its initial (*seed*) class incurs a penalty of ``log(num_classes)``,
the cost of encoding its class. This keeps words seen only once or twice from overfitting to the
contexts they happened to appear in.
"""

import math
from dataclasses import dataclass

import numpy as np

from ledgermill.llm import arrays

# A neighbour's position relative to the word. A self-loop (a word following itself) is counted
# once, separately, as ITSELF.
FOLLOWING, PRECEDING, ITSELF = range(3)

_SMOOTHING_ALPHA = 0.5


@dataclass(frozen=True)
class ContextCounts:
    """Sparse context counts: ``word`` has a neighbour of class ``kind`` on ``side``, ``n`` times."""

    word: np.ndarray
    side: np.ndarray
    kind: np.ndarray
    n: np.ndarray

    def class_bigrams(self, assignments: np.ndarray, num_classes: int) -> np.ndarray:
        """Aggregate the bigrams that start with these words into class bigram counts."""
        flat_idx = assignments[self.word] * num_classes + self.kind
        starts_bigram = self.side != PRECEDING
        return np.bincount(flat_idx, self.n * starts_bigram, num_classes**2).reshape(
            num_classes, num_classes
        )

    def commonest(self, num_classes: int) -> np.ndarray:
        """Return each word's most frequent context, encoded as ``side * num_classes + kind``."""
        sort_keys = (self.n * 3 + self.side) * num_classes + self.kind
        starts = np.flatnonzero(arrays.run_start_mask(self.word))
        return np.maximum.reduceat(sort_keys, starts) % (3 * num_classes)


def n_log_n(counts: np.ndarray) -> np.ndarray:
    """Compute ``n * log(n)`` elementwise, returning 0 where ``n`` is 0."""
    return counts * np.log(np.maximum(counts, 1))


def objective(class_bigrams: np.ndarray, num_moved: int) -> float:
    """Return the log-likelihood, penalized for the ``num_moved`` words outside their seed class."""
    return (
        n_log_n(class_bigrams).sum()
        - 2 * n_log_n(class_bigrams.sum(axis=0)).sum()
        - num_moved * math.log(len(class_bigrams))
    )


def propose_moves(
    class_bigrams: np.ndarray,
    contexts: ContextCounts,
    assignments: np.ndarray,
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's proposed class and the exact objective gain if only that word moved.

    The candidate is the alternative class under which the word's contexts are most likely. The
    word keeps its current class unless the gain is positive. No word moves into or out of class 0.
    """
    candidates = _find_best_alternative_classes(
        class_bigrams, contexts, assignments, seeds
    )
    moved_delta = (candidates != seeds).astype(int) - (assignments != seeds)
    gains = _compute_likelihood_gains(
        class_bigrams, contexts, assignments, candidates
    ) - moved_delta * math.log(len(class_bigrams))
    should_move = (gains > 0) & (assignments != 0) & (candidates != 0)
    return np.where(should_move, candidates, assignments), np.where(
        should_move, gains, 0
    )


def _find_best_alternative_classes(
    class_bigrams: np.ndarray,
    contexts: ContextCounts,
    assignments: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    num_classes = len(class_bigrams)
    word_idx = np.arange(len(assignments))
    smoothed = class_bigrams + _SMOOTHING_ALPHA
    pmi = np.log(smoothed * smoothed.sum() / np.outer(smoothed.sum(1), smoothed.sum(0)))
    weights = np.vstack([pmi.T, pmi, pmi.diagonal()]).astype(np.float32)
    counts = np.zeros((len(word_idx), len(weights)), np.float32)
    context_idx = np.minimum(
        contexts.side * num_classes + contexts.kind, ITSELF * num_classes
    )
    counts[contexts.word, context_idx] = contexts.n
    scores = counts @ weights
    scores[word_idx, seeds] += math.log(num_classes)
    scores[word_idx, assignments] = scores[:, 0] = -np.inf
    return scores.argmax(axis=1)


def _compute_likelihood_gains(
    class_bigrams: np.ndarray,
    contexts: ContextCounts,
    old_class: np.ndarray,
    new_class: np.ndarray,
) -> np.ndarray:
    word = contexts.word
    side = contexts.side
    context_class = contexts.kind
    counts = contexts.n

    def compute_gain(
        table: np.ndarray, idx: tuple | np.ndarray, delta: np.ndarray
    ) -> np.ndarray:
        return n_log_n(table[idx] + delta) - n_log_n(table)[idx]

    def sum_by_side(selector: np.ndarray | slice) -> np.ndarray:
        flat_idx = side[selector] * len(old_class) + word[selector]
        return np.bincount(flat_idx, counts[selector], 3 * len(old_class)).reshape(
            3, -1
        )

    # When the neighbour is in neither the old nor the new class, its count moves from one cell of
    # the bigram matrix to exactly one other.
    in_old = context_class == old_class[word]
    in_new = context_class == new_class[word]
    other_idx = np.flatnonzero(~(in_old | in_new))
    flat_bigrams = np.concatenate([class_bigrams.T, class_bigrams]).ravel()
    row_offsets = (
        side[other_idx] * len(class_bigrams) + context_class[other_idx]
    ) * len(class_bigrams)
    word_idx = word[other_idx]
    other_gains = compute_gain(
        flat_bigrams, row_offsets + old_class[word_idx], -counts[other_idx]
    ) + compute_gain(flat_bigrams, row_offsets + new_class[word_idx], counts[other_idx])

    following_old, preceding_old, self_loops = sum_by_side(in_old)
    following_new, preceding_new, _ = sum_by_side(in_new)
    class_counts = class_bigrams.sum(axis=0)
    word_counts = sum_by_side(slice(None))[FOLLOWING] + self_loops
    return (
        np.bincount(word_idx, other_gains, len(old_class))
        + compute_gain(
            class_bigrams,
            (old_class, old_class),
            -following_old - preceding_old - self_loops,
        )
        + compute_gain(
            class_bigrams, (old_class, new_class), preceding_old - following_new
        )
        + compute_gain(
            class_bigrams, (new_class, old_class), following_old - preceding_new
        )
        + compute_gain(
            class_bigrams,
            (new_class, new_class),
            following_new + preceding_new + self_loops,
        )
        - 2
        * (
            compute_gain(class_counts, old_class, -word_counts)
            + compute_gain(class_counts, new_class, word_counts)
        )
    )
