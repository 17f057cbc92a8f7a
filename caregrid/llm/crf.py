"""A linear-chain conditional random field (Lafferty et al., 2001) that tags spans using word-shape features.

Each line is one sequence. A token has four features: the lowercased word, its prefix, its shape (``Aaa-99``) and
its short shape (``Aa-9``). Each feature has separate weights for each position in the context window.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from caregrid.llm.adam import minimise
from caregrid.llm.arrays import time_major_order, offsets
from caregrid.llm.texts import WHITE_SPACE, Spans, Texts

# Number of tokens on each side of the current token in the context window.
CONTEXT = 2

# Split tokens on these characters as well as whitespace, to separate a value from its key and quotes.
SEPARATORS = WHITE_SPACE + b'="'

# Margins subtracted from the true label's score during training. Real text has far more tokens outside spans
# than any training set, so the outside label needs a larger margin.
OUTSIDE_MARGIN, SPAN_MARGIN = 6.0, 2.0

_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * 154,
)
_TRAIN_BATCH_SIZE = 128
_FEATURE_KINDS = 4
_MIN_FEATURE_COUNT = 4
_CHAINS_PER_BATCH = 1024

Span = tuple[str, int, int]


@dataclass(frozen=True)
class _Chains:
    """A batch of tokenized texts. ``context`` holds the token ID at each window offset, or -1 outside the line."""

    texts: Texts
    tokens: Spans
    features: np.ndarray
    context: np.ndarray
    order: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, column: pa.Array) -> "_Chains":
        texts = Texts.of(column)
        tokens = texts.words(SEPARATORS)
        encoded = pa.array(texts.hashes(tokens.starts, tokens.ends)).dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        example_indices = np.zeros(len(encoded.dictionary), np.int64)
        example_indices[token_ids] = np.arange(len(token_ids))

        starts = tokens.starts[example_indices]
        ends = tokens.ends[example_indices]
        raw = texts.data.tobytes()
        words, shapes = (
            np.frombuffer(data, np.uint8)
            for data in (raw.lower(), raw.translate(_SHAPES))
        )
        shape_changes = np.diff(shapes, prepend=np.uint8(ord(" "))) != 0
        short_shape_offsets = offsets(shape_changes)
        views = (
            (words, starts, ends),
            (texts.data, starts, np.minimum(ends, starts + 4)),
            (shapes, starts, ends),
            (
                shapes[shape_changes],
                short_shape_offsets[starts],
                short_shape_offsets[ends],
            ),
        )
        hashes = [
            Texts(data, texts.bounds).hashes(*bounds) + np.uint64(kind)
            for kind, (data, *bounds) in enumerate(views)
        ]

        lengths = np.diff(np.searchsorted(tokens.starts, texts.lines().ends), prepend=0)
        order, steps = time_major_order(lengths)
        positions = np.arange(len(token_ids)) + CONTEXT * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        padded = np.full(len(token_ids) + CONTEXT * (len(lengths) + 1), -1, np.int32)
        padded[positions] = token_ids
        context = padded[positions[order] + np.arange(-CONTEXT, CONTEXT + 1)[:, None]]
        return cls(
            texts,
            tokens,
            np.array(hashes),
            context,
            order,
            [slice(*step) for step in pairwise(steps.tolist())],
        )

    def character_spans(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index and the start and end code point offsets of each token range."""
        rows = self.tokens.rows[first_tokens]
        char_offset = self.texts.characters_before
        return (
            rows,
            char_offset(self.tokens.starts[first_tokens], rows),
            char_offset(self.tokens.ends[last_tokens], rows),
        )


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with BIO labels: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it.

    ``weights`` is indexed by window offset, feature and label. The ``known`` features, seen several times in
    training, are followed by one out-of-vocabulary entry per feature kind and one padding entry for line boundaries.
    """

    kinds: tuple[str, ...]
    known: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        epochs: int,
        penalty: float,
    ) -> "SpanTagger":
        """Fit a tagger to spans (kind, start, end) by maximising conditional likelihood with an L2 ``penalty``."""
        kinds = tuple(
            sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        )
        batches = []
        for start in range(0, len(texts), _TRAIN_BATCH_SIZE):
            chains = _Chains.of(
                pa.array(texts[start : start + _TRAIN_BATCH_SIZE], pa.string())
            )
            batches.append(
                (
                    chains,
                    _label_tokens(
                        chains, spans[start : start + _TRAIN_BATCH_SIZE], kinds
                    ),
                )
            )
        seen = [
            chains.features[:, chains.context[CONTEXT]].ravel() for chains, _ in batches
        ]
        features, counts = np.unique(
            np.concatenate([np.zeros(_MIN_FEATURE_COUNT, np.uint64), *seen]),
            return_counts=True,
        )
        vocabulary = features[counts >= _MIN_FEATURE_COUNT]
        num_labels = 2 * len(kinds) + 1
        shapes = (
            (2 * CONTEXT + 1, len(vocabulary) + _FEATURE_KINDS + 1, num_labels),
            num_labels,
            (num_labels, num_labels),
        )
        tagger = cls(
            kinds, vocabulary, *(np.zeros(shape, np.float32) for shape in shapes)
        )
        minimise(
            [tagger.weights, tagger.bias, tagger.transitions],
            lambda batch: tagger.gradients(*batch, penalty),
            batches,
            epochs,
            0.1,
        )
        return tagger

    def spans(self, column: pa.Array) -> list[list[Span]]:
        """Return the spans in each text's most likely label sequence, with offsets in code points."""
        chains = _Chains.of(column)
        labels = np.zeros(len(chains.order) + 1, np.int64)
        labels[chains.order] = viterbi(
            self._emissions(chains)[0], self.transitions, chains.steps
        )
        kinds = (labels - 1) // 2
        is_continuation = (labels % 2 == 0) & (kinds == np.roll(kinds, 1))
        is_continuation[chains.order[chains.context[CONTEXT - 1] < 0]] = False
        first_tokens, last_tokens = (
            np.flatnonzero((labels > 0) & ~np.roll(is_continuation, shift))
            for shift in (0, -1)
        )
        predictions: list[list[Span]] = [[] for _ in range(len(column))]
        for kind, row, start, end in zip(
            kinds[first_tokens],
            *chains.character_spans(first_tokens, last_tokens),
            strict=True
        ):
            predictions[row].append((self.kinds[kind], int(start), int(end)))
        return predictions

    def gradients(
        self, chains: _Chains, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Return the loss gradients with respect to the weights, bias and transitions."""
        emissions, feature_ids = self._emissions(chains)
        emissions[np.arange(len(labels)), labels] -= np.where(
            labels, SPAN_MARGIN, OUTSIDE_MARGIN
        )
        grad_emissions, grad_transitions = likelihood_gradients(
            emissions, self.transitions, chains.steps, labels
        )
        grad_weights = penalty * self.weights
        for grad, token_ids in zip(grad_weights, chains.context, strict=True):
            flat_indices = feature_ids[:, token_ids, None] * len(self.bias) + np.arange(
                len(self.bias)
            )
            sums = np.bincount(
                flat_indices.ravel(),
                np.broadcast_to(grad_emissions, flat_indices.shape).ravel(),
                grad.size,
            )
            grad += sums.reshape(grad.shape)
        return [grad_weights, grad_emissions.sum(axis=0), grad_transitions]

    def _emissions(self, chains: _Chains) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission scores per token and label, and each distinct token's feature indices in ``weights``."""
        ids = np.searchsorted(self.known, chains.features)
        oov_ids = len(self.known) + np.arange(_FEATURE_KINDS)[:, None]
        padding_ids = np.full_like(oov_ids, len(self.known) + _FEATURE_KINDS)
        ids = np.hstack(
            [
                np.where(
                    self.known.take(ids, mode="clip") == chains.features, ids, oov_ids
                ),
                padding_ids,
            ]
        )
        scores = np.tile(self.bias, (len(chains.order), 1))
        for offset_weights, token_ids in zip(self.weights, chains.context, strict=True):
            scores += (
                offset_weights.take(ids, axis=0).sum(axis=0).take(token_ids, axis=0)
            )
        return scores, ids


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, steps: Sequence[slice]
) -> np.ndarray:
    """Decode the highest-scoring labels for a batch of sequences whose tokens are in time-major order."""
    scores = np.ascontiguousarray(emissions.T)
    for prev, step in pairwise(steps):
        for start in range(0, step.stop - step.start, _CHAINS_PER_BATCH):
            batch = slice(start, min(start + _CHAINS_PER_BATCH, step.stop - step.start))
            scores[:, step][:, batch] += (
                scores[:, prev][:, None, batch] + transitions[:, :, None]
            ).max(axis=0)
    labels = np.zeros(len(emissions), np.int64)
    next_labels = labels[:0]
    for step in reversed(steps):
        scores[:, step.start : step.start + len(next_labels)] += transitions[
            :, next_labels
        ]
        labels[step] = next_labels = scores[:, step].argmax(axis=0)
    return labels


def likelihood_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    steps: Sequence[slice],
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return negative log-likelihood gradients for the emissions and transitions (expected minus observed counts)."""
    potentials = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    step_pairs = [
        (slice(prev.start, prev.start + step.stop - step.start), step)
        for prev, step in pairwise(steps)
    ]
    alpha = potentials.copy()
    beta = np.ones_like(potentials)
    grad_transitions = np.zeros_like(exp_transitions)
    for prev, step in step_pairs:
        alpha[step] = _normalise_rows(alpha[prev] @ exp_transitions * potentials[step])
    for prev, step in reversed(step_pairs):
        message = potentials[step] * beta[step]
        prev_beta = message @ exp_transitions.T
        grad_transitions += exp_transitions * (
            (alpha[prev] / (alpha[prev] * prev_beta).sum(axis=1, keepdims=True)).T
            @ message
        )
        np.subtract.at(grad_transitions, (labels[prev], labels[step]), 1)
        beta[prev] = _normalise_rows(prev_beta)
    grad_emissions = _normalise_rows(alpha * beta)
    grad_emissions[np.arange(len(labels)), labels] -= 1
    return grad_emissions, grad_transitions


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _label_tokens(
    chains: _Chains, spans: Sequence[Sequence[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    """Return each token's BIO label in time-major order. A token that overlaps a span is treated as part of it."""
    token_indices = np.arange(len(chains.order))
    rows, starts, ends = chains.character_spans(token_indices, token_indices)
    labels = np.zeros(len(rows), np.int64)
    for row, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            overlapping = np.flatnonzero(
                (rows == row) & (starts < end) & (ends > start)
            )
            labels[overlapping] = 2 * kinds.index(kind) + 2
            labels[overlapping[:1]] -= 1
    return labels[chains.order]
