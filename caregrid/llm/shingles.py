"""Word shingling and pairwise Jaccard similarity between two small blocks of shingle sets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caregrid.llm.arrays import splitmix64, offsets
from caregrid.llm.texts import WHITE_SPACE, Texts, ngram_hashes

_TOKENS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityRule:
    """Two sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent`` percent.

    Candidates are prefix-filtered under the rarest-first token order and ``random_orders`` global permutations.
    """

    words: int = 5
    percent: int = 75
    random_orders: int = 2

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent lies between 1 and 100"
            )

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap needed to match a set of ``size`` tokens, also the other set's minimum size."""
        return (size * self.percent + 99) // 100


class ShingleSet(NamedTuple):
    """A set's tokens, and the tokens in its rarest-first prefix that can produce a match."""

    tokens: np.ndarray
    rare: np.ndarray


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens, and the shingle count per text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    raw_texts = Texts.of(column)
    texts = Texts(
        np.frombuffer(raw_texts.data.tobytes().lower(), np.uint8), raw_texts.bounds
    )
    spans = texts.words(WHITE_SPACE)
    tokens, counts = ngram_hashes(
        texts.hashes(spans.starts, spans.ends), spans.counts, words
    )
    bounds = offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[bounds] = True
    return tokens[is_first[:-1]], np.diff(offsets(is_first)[bounds])


def find_similar_pairs(
    left: Sequence[ShingleSet],
    right: Sequence[ShingleSet],
    wanted: np.ndarray,
    rule: SimilarityRule,
) -> np.ndarray:
    """Return a mask of matching ``wanted`` pairs: prefix-filter under every order, then verify on the full sets."""
    multipliers = (
        splitmix64(np.arange(1, rule.random_orders + 1, dtype=np.uint64)).view(np.int64)
        | 1
    )
    candidates = wanted
    for get_prefix in (
        lambda member: member.rare,
        *(partial(_permuted_prefix, rule, multiplier) for multiplier in multipliers),
    ):
        candidates = candidates & (_overlaps(left, right, candidates, get_prefix) > 0)
    overlaps = _overlaps(left, right, candidates, lambda member: member.tokens)
    size_sums = np.add.outer(
        *([len(member.tokens) for member in side] for side in (left, right))
    )
    return candidates & (100 * overlaps >= rule.percent * (size_sums - overlaps))


def _permuted_prefix(
    rule: SimilarityRule, multiplier: np.int64, member: ShingleSet
) -> np.ndarray:
    """Return the set's prefix under the global token permutation defined by an odd ``multiplier``."""
    last_index = len(member.tokens) - rule.least_overlap(len(member.tokens))
    return np.partition(member.tokens * multiplier, last_index)[: last_index + 1]


def _overlaps(
    left: Sequence[ShingleSet],
    right: Sequence[ShingleSet],
    wanted: np.ndarray,
    part: Callable[[ShingleSet], np.ndarray],
) -> np.ndarray:
    """Return intersection sizes of the tokens selected by ``part``, computed for at least the ``wanted`` pairs."""
    overlaps = np.zeros(wanted.shape, np.int64)
    rows = wanted.any(axis=1).nonzero()[0]
    columns = wanted.any(axis=0).nonzero()[0]
    if not len(rows):
        return overlaps
    token_sets = [part(left[row]) for row in rows] + [
        part(right[column]) for column in columns
    ]
    tokens = np.concatenate(token_sets)
    order = tokens.argsort()
    tokens = tokens[order]
    set_ids = np.repeat(
        np.arange(len(token_sets)), [len(token_set) for token_set in token_sets]
    )[order]
    is_duplicate = np.zeros(len(tokens) + 1, bool)
    is_duplicate[1:-1] = tokens[1:] == tokens[:-1]
    # Compute overlaps as a product of incidence matrices, restricted to tokens that occur in multiple sets.
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    token_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]
    for first_id in range(
        0, token_ids[-1] + 1 if len(token_ids) else 0, _TOKENS_PER_PRODUCT
    ):
        start, end = token_ids.searchsorted([first_id, first_id + _TOKENS_PER_PRODUCT])
        incidence = np.zeros(
            (len(token_sets), token_ids[end - 1] - first_id + 1), np.float32
        )
        incidence[set_ids[start:end], token_ids[start:end] - first_id] = 1
        overlaps[rows[:, None], columns] += (
            incidence[: len(rows)] @ incidence[len(rows) :].T
        ).astype(np.int64)
    return overlaps
