"""Utilities for ragged arrays: variable-length sequences concatenated into flat numpy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return sequence_ids, np.arange(len(sequence_ids)) - offsets(lengths)[sequence_ids]


def time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices in time-major order and the start offset of each time step.

    Sequences are sorted longest first, so those active at each step are a prefix of the previous step's.
    This lets a recurrence be vectorized across all sequences without padding.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps, sequence_ranks = enumerate_runs(batch_sizes)
    return offsets(lengths)[np.argsort(-lengths, kind="stable")][
        sequence_ranks
    ] + steps, offsets(batch_sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into contiguous slices whose total weight, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(offsets(weights)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from sequence lengths and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def from_lists(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return a numpy view of each list in a numeric Arrow list array. Null lists become empty arrays."""
    values = list_array.flatten().to_numpy()
    bounds = offsets(list_array.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(bounds.tolist())]
