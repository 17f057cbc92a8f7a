"""Batched Smith-Waterman local alignment for pairs of word sequences."""

from collections.abc import Sequence

import numpy as np

from caregrid.llm.arrays import slice_by_weight

MATCH, MISMATCH, GAP = 2, -1, -1

_CELLS_PER_ROW = 2**16


def align(patterns: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return each pair's best local alignment score, with its start and end offsets in the passage.

    Ties are broken by the earliest start. Memory usage is linear in the sequence lengths.
    """
    lengths = np.array([len(passage) for passage in passages], np.int64)
    # Bucket pairs by passage length to reduce padding.
    length_buckets = np.frexp(lengths)[1]
    result = np.zeros((len(passages), 3), np.int64)
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        for chunk in slice_by_weight(lengths[bucket_indices], _CELLS_PER_ROW):
            indices = bucket_indices[chunk]
            result[indices] = _align(
                _pad_sequences([patterns[i] for i in indices], 0),
                _pad_sequences([passages[i] for i in indices], 1),
            )
    return result


def _pad_sequences(sequences: list[np.ndarray], pad_value: int) -> np.ndarray:
    padded = np.full((len(sequences), max(map(len, sequences))), pad_value, np.int64)
    for row, sequence in zip(padded, sequences, strict=True):
        row[: len(sequence)] = sequence
    return padded


def _align(patterns: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Align a padded batch. Each cell packs ``(score << 32) - start`` so that a single maximum tracks both."""
    match, mismatch, gap = (score << 32 for score in (MATCH, MISMATCH, GAP))
    positions = np.arange(passages.shape[1] + 1)
    row = np.tile(-positions, (len(passages), 1))
    best = row.copy()
    for word in patterns.T:
        diagonal = row[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        row = np.maximum(row + gap, -positions)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # With a linear gap penalty, horizontal moves reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap * positions, axis=1) + gap * positions
        np.maximum(best, row, out=best)
    negated_scores, starts = np.divmod(-best.max(axis=1), 2**32)
    return np.column_stack([-negated_scores, starts, best.argmax(axis=1)])
