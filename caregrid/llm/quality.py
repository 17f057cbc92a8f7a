"""A quality classifier over averaged embeddings of hashed words and character n-grams.

Implements the fastText model from Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from caregrid.llm.arrays import slice_by_weight
from caregrid.llm.frames import (
    select_document_columns,
    limit_arrow_batch_size,
    sample_rows,
    limit_by_bytes,
)
from caregrid.llm.texts import BYTE_MASKS, MULTIPLIERS, WHITE_SPACE, Texts

BUCKET_BITS = 18
SUBWORD_BYTES = (3, 4, 5)

# Each byte of text produces about three features, so chunks are smaller here than in other modules.
_CHUNK_BYTES = 2**17
_SPACES = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, reduced to the parameters needed for inference.

    Averaging embeddings commutes with the output layer, and a softmax over two labels depends only on the
    difference of their logits. Each bucket's embedding is therefore stored as a scalar margin towards label 1.
    """

    margins: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        margin_sums, feature_counts = np.zeros((2, len(texts)))
        for rows, buckets, features_per_segment in _iter_features(texts):
            segment_ids = np.repeat(np.arange(len(rows)), features_per_segment)
            np.add.at(
                margin_sums,
                rows,
                np.bincount(segment_ids, self.margins[buckets], len(rows)),
            )
            np.add.at(feature_counts, rows, features_per_segment)
        return 0.5 + 0.5 * np.tanh(
            (margin_sums / np.maximum(feature_counts, 1) + self.bias) / 2
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 3000,
    max_bytes: int = 12 * 2**20,
    embedding_dim: int = 8,
    max_steps: int = 12_000,
) -> QualityModel:
    """Train a model with stochastic gradient descent on the documents labelled 0 or 1 in ``labels``.

    Training uses a hash-based sample of at most ``max_examples`` labels and ``max_bytes`` of untruncated
    text. Text is the only input feature. Other label values and labels without a matching document are ignored,
    and duplicate rows count once. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    sampled_labels = broadcast(sample_rows(valid_labels, max_examples, "doc_id"))
    examples = limit_by_bytes(
        select_document_columns(documents).join(sampled_labels, "doc_id").distinct(),
        "text",
        max_bytes,
    )
    training_data = examples.select(
        xxhash64("*").alias("draw"), "label", "text"
    ).toArrow()
    return _fit(training_data.sort_by("draw"), embedding_dim, max_steps)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability of label 1 for the full ``text``.

    Rows are scored independently, including duplicates. A null or blank text has no features, so its score
    depends only on the model's bias. Empty input returns an empty DataFrame.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return limit_arrow_batch_size(documents).withColumn("score", score("text"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the input rows, unchanged, whose :func:`score_quality` score is at least ``threshold``."""
    scored = score_quality(
        documents.select("text", struct("*").alias("document")), model
    )
    return scored.filter(col("score") >= threshold).select("document.*")


def _iter_features(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield features in bounded chunks as (row index per text segment, hash buckets, feature count per segment).

    Long texts are split into segments at word boundaries. Split points do not depend on the rest of the batch.
    """
    padded = Texts.of(pc.binary_join_element_wise("", column.cast(pa.string()), " "))
    data = padded.data.tobytes().translate(_SPACES)
    split_points = []
    for start, end in pairwise(padded.bounds.tolist()):
        while start >= 0:
            split_points.append(start)
            start = data.find(b" ", start + _CHUNK_BYTES, end)
    rows = np.searchsorted(padded.bounds, split_points, "right") - 1
    bounds = np.array([*split_points, len(data)])
    for chunk in slice_by_weight(np.diff(bounds), _CHUNK_BYTES):
        start = bounds[chunk.start]
        end = bounds[chunk.stop]
        segments = Texts(
            np.frombuffer(data[start:end] + b" ", np.uint8),
            bounds[chunk.start : chunk.stop + 1] - start,
        )
        for buckets, counts in _hash_features(segments):
            yield rows[chunk], buckets, counts


def _hash_features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each feature type, its hash buckets in text order and the feature count per text.

    The types are words and the byte 3-, 4- and 5-grams of each space-padded word. A word that repeats the
    previous one is mapped to a sentinel hash, since a bag of words cannot capture consecutive repetition.
    """
    words = texts.words(b" ")
    hashes = texts.hashes(words.starts, words.ends)
    hashes[1:][(hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])] = 0
    features = [(hashes, words.counts)]

    in_word = np.append(texts.data != ord(" "), np.zeros(max(SUBWORD_BYTES), bool))
    windows = texts.windows.copy()
    for length in SUBWORD_BYTES:
        interior_masks = [
            in_word[shift : shift + len(texts.data)] for shift in range(1, length - 1)
        ]
        starts = np.flatnonzero(np.logical_and.reduce(interior_masks))
        features.append(
            (
                windows[starts] & BYTE_MASKS[length],
                np.diff(np.searchsorted(starts, texts.bounds)),
            )
        )
    shift = np.uint64(64 - BUCKET_BITS)
    return [
        ((values * np.uint64(MULTIPLIERS[0]) >> shift).view(np.int64), counts)
        for values, counts in features
    ]


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a single text and their relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate([buckets for _, buckets, _ in _iter_features(text)]),
        return_counts=True,
    )
    return buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _fit(training_data: pa.Table, embedding_dim: int, max_steps: int) -> QualityModel:
    """Learn an embedding for each bucket and a softmax layer over their mean, one example per step."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, embedding_dim), np.float32)
    bias = np.zeros(2, np.float32)
    weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    texts = training_data["text"].combine_chunks()
    examples = [
        (*_bag_of_features(texts[row : row + 1]), label)
        for row, label in enumerate(training_data["label"].to_pylist())
    ]

    order = rng.permutation(min(max_steps, 30 * len(examples)))
    for step, index in enumerate(order.tolist()):
        buckets, frequencies, label = examples[index % len(examples)]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bucket_embeddings
        logits = hidden @ weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= 0.2 * (1 - step / len(order))
        # Divide by the squared L2 norm so the update to the mean embedding is independent of text length.
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies / (frequencies @ frequencies), weights @ error
        )
        weights -= 0.1 * np.outer(hidden, error)
        bias -= 0.1 * error
    return QualityModel(
        embeddings @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])
    )
