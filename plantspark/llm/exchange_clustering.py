"""Cluster words into classes that maximise the likelihood of a class bigram model.

See Brown et al., "Class-Based n-gram Models of Natural Language", 1992, and for the exchange
algorithm Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering", 1998.
"""

from __future__ import annotations

import numpy as np


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Count how often each class (row) is followed by each class (column)."""
    one_hot = np.eye(num_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def _insertion_gains(
    class_bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word with these neighbour counts to each class."""
    baseline = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    row_deltas = _n_log_n(class_bigrams + next_counts) - baseline
    column_deltas = _n_log_n(class_bigrams + prev_counts[:, None]) - baseline
    gains = (
        row_deltas.sum(axis=1)
        - row_deltas.diagonal()
        + column_deltas.sum(axis=0)
        - column_deltas.diagonal()
    )
    gains += (
        _n_log_n(diagonal + next_counts + prev_counts + self_count)
        - baseline.diagonal()
    )
    for totals, neighbour_counts in (
        (class_bigrams.sum(axis=1) + prev_counts, next_counts),
        (class_bigrams.sum(axis=0) + next_counts, prev_counts),
    ):
        gains -= _n_log_n(totals + neighbour_counts.sum() + self_count) - _n_log_n(
            totals
        )
    return gains


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood, given the class bigram counts."""
    return (
        _n_log_n(class_bigrams).sum()
        - _n_log_n(class_bigrams.sum(axis=0)).sum()
        - _n_log_n(class_bigrams.sum(axis=1)).sum()
    )


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _unique_row_deltas(
    class_bigrams: np.ndarray, row_indices: np.ndarray, increments: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the per-cell change in n log n for each distinct (row, increment) pair.

    Also returns each input pair's index among them. Most words have the same small counts, so few pairs are distinct.
    """
    unique_keys, inverse = np.unique(
        increments * len(class_bigrams) + row_indices, return_inverse=True
    )
    counts, rows = np.divmod(unique_keys, len(class_bigrams))
    return (
        rows,
        _n_log_n(class_bigrams[rows] + counts[:, None]) - _n_log_n(class_bigrams)[rows],
        inverse,
    )


def _row_gains(
    class_bigrams: np.ndarray, current_classes: np.ndarray, next_counts: np.ndarray
) -> np.ndarray:
    """Return the gain of each word-to-class move in the source and target rows, excluding those classes' columns."""
    words, neighbour_classes = np.nonzero(next_counts)
    words, neighbour_classes = (
        index[neighbour_classes != current_classes[words]]
        for index in (words, neighbour_classes)
    )
    counts = next_counts[words, neighbour_classes]
    columns, deltas, inverse = _unique_row_deltas(
        class_bigrams.T, neighbour_classes, counts
    )
    deltas[np.arange(len(columns)), columns] = 0
    indicators = np.zeros((len(current_classes), len(deltas)))
    indicators[words, inverse] = 1
    removal_deltas = _n_log_n_delta(
        class_bigrams[current_classes[words], neighbour_classes], -counts
    )
    gains = (
        indicators @ deltas
        + np.bincount(words, removal_deltas, len(current_classes))[:, None]
    )
    gains[words, neighbour_classes] -= removal_deltas
    return gains


def move_gains(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of moving each word (row) to each class (column), with other words fixed.

    `next_counts` and `prev_counts` count the other words that follow and precede it, by class.
    `self_counts` counts how often it follows itself.
    """
    row_indices = np.arange(len(current_classes))
    totals = class_bigrams.sum(axis=0)
    gains = _row_gains(class_bigrams, current_classes, next_counts) + _row_gains(
        class_bigrams.T, current_classes, prev_counts
    )
    frequencies, inverse = np.unique(
        next_counts.sum(axis=1) + self_counts, return_inverse=True
    )
    gains -= 2 * (
        _n_log_n_delta(totals, frequencies[:, None])[inverse]
        + _n_log_n_delta(totals[current_classes], -frequencies[inverse])[:, None]
    )

    # Add the four cells where the rows and columns of the source and target classes intersect.
    to_current = next_counts[row_indices, current_classes]
    from_current = prev_counts[row_indices, current_classes]
    combined_counts = next_counts + prev_counts + self_counts[:, None]
    gains += _n_log_n_delta(
        class_bigrams[current_classes, current_classes],
        -combined_counts[row_indices, current_classes],
    )[:, None]
    words, targets = np.nonzero(combined_counts)
    gains[words, targets] += _n_log_n_delta(
        class_bigrams[targets, targets], combined_counts[words, targets]
    )
    for matrix, added, removed in (
        (class_bigrams, from_current, next_counts),
        (class_bigrams.T, to_current, prev_counts),
    ):
        _, deltas, inverse = _unique_row_deltas(matrix, current_classes, added)
        off_diagonal_gains = deltas[inverse]
        off_diagonal_gains[words, targets] = _n_log_n_delta(
            matrix[current_classes[words], targets],
            added[words] - removed[words, targets],
        )
        gains += off_diagonal_gains
    gains[row_indices, current_classes] = 0
    return gains


def best_classes(gains: np.ndarray, current_classes: np.ndarray) -> np.ndarray:
    """Return each row's highest-gain non-boundary class. Ties go to the current class, then the lowest index."""
    row_indices = np.arange(len(current_classes))
    best = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[row_indices, best] > gains[row_indices, current_classes] + 1e-6,
        best,
        current_classes,
    )


def _order_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    return 1 + np.argsort(-frequencies[1:], kind="stable")


def run_exchange_sweep(
    bigrams: np.ndarray,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    external_counts: np.ndarray,
) -> None:
    """Move each non-boundary word to its best class, most frequent first.

    Updates `classes` and `class_bigrams` in place. `external_counts` counts, by class, the words
    outside `bigrams` that follow and precede each word.
    """
    frequencies = bigrams.sum(axis=1) + external_counts[:, 0].sum(axis=1)
    for word in _order_by_frequency(frequencies)[: np.count_nonzero(frequencies[1:])]:
        word_class = classes[word]
        self_count = bigrams[word, word]
        internal_counts = [
            np.bincount(classes, side_counts, len(class_bigrams))
            for side_counts in (bigrams[word], bigrams[:, word])
        ]
        next_counts, prev_counts = external_counts[word] + internal_counts
        next_counts[word_class] -= self_count
        prev_counts[word_class] -= self_count
        class_bigrams[word_class] -= next_counts
        class_bigrams[:, word_class] -= prev_counts
        class_bigrams[word_class, word_class] -= self_count
        word_class = classes[word] = best_classes(
            _insertion_gains(class_bigrams, next_counts, prev_counts, self_count)[None],
            classes[[word]],
        )[0]
        class_bigrams[word_class] += next_counts
        class_bigrams[:, word_class] += prev_counts
        class_bigrams[word_class, word_class] += self_count


def cluster_words(bigrams: np.ndarray, num_classes: int, sweeps: int) -> np.ndarray:
    """Assign each word a class below `num_classes`, given how often each word (row) precedes each word (column).

    Word 0 is the text boundary token, and class 0 is reserved for it. Stops early once a sweep moves no words.
    """
    classes = np.zeros(len(bigrams), np.int64)
    classes[_order_by_frequency(bigrams.sum(axis=0))] = 1 + np.arange(
        len(bigrams) - 1
    ) % (num_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, num_classes)
    for _ in range(sweeps):
        previous_classes = classes.copy()
        run_exchange_sweep(
            bigrams, classes, class_bigrams, np.zeros((len(bigrams), 2, num_classes))
        )
        if np.array_equal(classes, previous_classes):
            break
    return classes
