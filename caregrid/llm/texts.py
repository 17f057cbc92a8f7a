"""Vectorised word splitting, line splitting and hashing for batches of texts, without per-item Python objects."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caregrid.llm.arrays import enumerate_runs, splitmix64, offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Two independent odd multipliers for hashing sequences of words.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in text order, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer, each followed by a line break. Null texts are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column without normalising the text."""
        return cls(
            *flatten_bytes(
                pc.binary_join_element_wise(
                    column.cast(pa.string()).fill_null(""), "", "\n"
                )
            )
        )

    @classmethod
    def folded(cls, column: pa.Array) -> "Texts":
        """Lowercase the texts and replace non-ASCII, non-word characters with spaces, preserving character offsets."""
        return cls.of(
            pc.replace_substring_regex(
                pc.utf8_lower(column), r"[^\x00-\x7F\pL\pN\pM]", " "
            )
        )

    def words(self, separators: bytes) -> Spans:
        """Return the spans of all words, defined as maximal runs of non-separator bytes."""
        in_word = np.frombuffer(
            self.data.tobytes().translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return self._spans(boundaries[0::2], boundaries[1::2])

    def lines(self) -> Spans:
        """Return the spans of all lines, including blank ones, without their line breaks."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, processing it in 8-byte blocks."""
        lengths = ends - starts
        hashes = splitmix64(
            self.windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        span_ids, block_indices = enumerate_runs((lengths[long_spans] - 1) // 8)
        span_ids = long_spans[span_ids]
        block_offsets = 8 * block_indices + 8
        tail_blocks = (
            self.windows[starts[span_ids] + block_offsets]
            & BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
        )
        np.add.at(
            hashes,
            span_ids,
            splitmix64(
                tail_blocks
                + block_offsets.astype(np.uint64) * np.uint64(MULTIPLIERS[0])
            ),
        )
        return splitmix64(hashes)

    def characters_before(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of their texts."""
        count_continuation_bytes = self._trailing_bytes.searchsorted
        return (
            positions
            - count_continuation_bytes(positions)
            - (self.bounds - count_continuation_bytes(self.bounds))[rows]
        )

    @cached_property
    def windows(self) -> np.ndarray:
        """The 8-byte sliding window at each byte position, as a little-endian uint64."""
        return np.ndarray(
            len(self.data) + 1,
            "<u8",
            np.concatenate([self.data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, which must not contain nulls."""
    _, bounds, data = (column := column.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from a byte buffer and value offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``length`` words, and the n-gram count per text.

    A text with fewer words gets a single hash covering all of them, and a text without words gets none.
    """
    padded = np.zeros(
        len(word_hashes) + (len(word_counts) + 1) * (length - 1), np.uint64
    )
    padded[
        np.arange(len(word_hashes))
        + np.repeat(np.arange(len(word_counts)) * (length - 1), word_counts)
    ] = word_hashes
    hashes = np.zeros(len(padded) - length + 1, np.uint64)
    for shift in range(length):
        hashes *= np.uint64(MULTIPLIERS[0])
        hashes += padded[shift : shift + len(hashes)]
    ngram_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    gaps = np.repeat(
        offsets(word_counts + length - 1 - ngram_counts)[:-1], ngram_counts
    )
    return splitmix64(hashes[np.arange(len(gaps)) + gaps]).view(np.int64), ngram_counts


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, multiplier: int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``word_hashes[start:end]``. Ranges can be of any length."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes) + 1, factor, np.uint64))
        for factor in (multiplier, pow(multiplier, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers[:-1])]
    )
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )
