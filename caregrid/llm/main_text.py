"""Main-text extraction from web pages using a BiLSTM block labeller.

Each page is a sequence of leaf blocks, represented by their tag paths, words and a few numeric features. A
bidirectional LSTM encodes the sequence, so every block is classified in the context of the whole page (based on
Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from caregrid.llm.adam import minimise
from caregrid.llm.arrays import offsets
from caregrid.llm.frames import map_texts, sample_rows, limit_by_bytes
from caregrid.llm.html_blocks import Block, Element, split_blocks
from caregrid.llm.lstm import BidirectionalLstm
from caregrid.llm.page_layouts import (
    ARTICLE_NAMES,
    BOILERPLATE_NAMES,
    LabelledPage,
    generate_synthetic_pages,
    label_by_landmarks,
)
from caregrid.llm.texts import WHITE_SPACE, Texts

# Embedding table shapes (hash buckets, dimensions) for tag-path names and words, and the LSTM hidden size.
PATH_EMBEDDING_SHAPE = (2**15, 12)
WORD_EMBEDDING_SHAPE = (2**12, 4)
HIDDEN_SIZE = 20

_TRAIN_BATCH_SIZE = 24
_NUMERIC_FEATURE_COUNT = 15
# Weight decay keeps word embeddings small unless they are consistently predictive.
_WORD_DECAY = 0.01


@dataclass(frozen=True)
class _SparseFeatures:
    """Weighted hashed features, stored as a sparse block-by-bucket matrix in COO format."""

    blocks: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray | float

    def vectors(self, embeddings: np.ndarray, num_blocks: int) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(
                    self.blocks, column[self.buckets] * self.weights, num_blocks
                )
                for column in embeddings.T
            ]
        )

    def gradient(self, grad_vectors: np.ndarray, num_buckets: int) -> np.ndarray:
        return (
            _SparseFeatures(self.buckets, self.blocks, self.weights)
            .vectors(grad_vectors, num_buckets)
            .astype(np.float32)
        )


@dataclass(frozen=True)
class _Sequences:
    """Model input features for a batch of pages."""

    lengths: np.ndarray
    paths: _SparseFeatures
    words: _SparseFeatures
    measures: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> "_Sequences":
        blocks = [block for page in pages for block in page]
        path_keys = [(block.element.tag, block.path) for block in blocks]
        buckets_by_path = {
            (tag, path): sorted(
                crc32(name.encode()) % PATH_EMBEDDING_SHAPE[0]
                for name in (f"<{tag}", *path)
            )
            for tag, path in set(path_keys)
        }
        path_buckets = pa.array(
            [buckets_by_path[key] for key in path_keys], pa.list_(pa.int64())
        )
        texts = Texts.of(pa.array([block.text for block in blocks], pa.string()))
        words = texts.words(WHITE_SPACE)
        word_buckets = (
            texts.hashes(words.starts, words.ends).view(np.int64)
            % WORD_EMBEDDING_SHAPE[0]
        )
        return cls(
            np.array([len(page) for page in pages], np.int64),
            _SparseFeatures(
                path_buckets.value_parent_indices().to_numpy(),
                path_buckets.values.to_numpy(),
                1.0,
            ),
            # Smooth the word count so that word features do not dominate in one- or two-word blocks.
            _SparseFeatures(
                words.rows, word_buckets, 1 / (words.counts + 20)[words.rows]
            ),
            np.array(
                [row for page in pages for row in _extract_numeric_features(page)],
                np.float32,
            ).reshape(-1, _NUMERIC_FEATURE_COUNT),
        )


@dataclass(frozen=True)
class BlockLabeller:
    """Block classifier: tag-path and word embeddings, a BiLSTM, and a logistic layer over its states and inputs."""

    path_vectors: np.ndarray
    word_vectors: np.ndarray
    lstm: BidirectionalLstm
    output: np.ndarray

    @classmethod
    def fit(cls, pages: Sequence[LabelledPage], epochs: int = 5) -> "BlockLabeller":
        """Train on labelled pages by minimising cross-entropy loss."""
        rng = np.random.default_rng(0)
        input_size = (
            PATH_EMBEDDING_SHAPE[1] + WORD_EMBEDDING_SHAPE[1] + _NUMERIC_FEATURE_COUNT
        )
        lstm = BidirectionalLstm.initial(input_size, HIDDEN_SIZE, rng)
        output_weights = rng.normal(0, 0.1, 2 * HIDDEN_SIZE + input_size).astype(
            np.float32
        )
        model = cls(
            np.zeros(PATH_EMBEDDING_SHAPE, np.float32),
            np.zeros(WORD_EMBEDDING_SHAPE, np.float32),
            lstm,
            output_weights,
        )
        batches = [
            (
                _Sequences.of([pages[i][0] for i in batch_indices]),
                np.concatenate([pages[i][1] for i in batch_indices]),
            )
            for batch_indices in batched(rng.permutation(len(pages)), _TRAIN_BATCH_SIZE)
        ]
        parameters = [
            model.path_vectors,
            model.word_vectors,
            lstm.input_weights,
            lstm.state_weights,
            lstm.bias,
            output_weights,
        ]
        minimise(
            parameters, lambda batch: model._gradients(*batch), batches, epochs, 0.03
        )
        return model

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask per page indicating which blocks are main text."""
        sequences = _Sequences.of(pages)
        return np.split(
            self._forward(sequences)[0] @ self.output > 0,
            offsets(sequences.lengths)[1:-1],
        )

    def _forward(self, sequences: _Sequences) -> tuple:
        num_blocks = len(sequences.measures)
        embeddings = sequences.paths.vectors(
            self.path_vectors, num_blocks
        ), sequences.words.vectors(self.word_vectors, num_blocks)
        inputs = np.hstack([*embeddings, sequences.measures], dtype=np.float32)
        states, backward = self.lstm.run(inputs, sequences.lengths)
        return np.hstack([states, inputs]), backward

    def _gradients(self, sequences: _Sequences, labels: np.ndarray) -> list[np.ndarray]:
        features, backward = self._forward(sequences)
        grad_logits = (
            (0.5 + 0.5 * np.tanh(features @ self.output / 2) - labels)
            / _TRAIN_BATCH_SIZE
        ).astype(np.float32)
        grad_states, grad_skip = np.hsplit(
            np.outer(grad_logits, self.output), [2 * HIDDEN_SIZE]
        )
        grad_inputs, *grad_lstm = backward(grad_states)
        grad_paths, grad_words, _ = np.hsplit(
            grad_inputs + grad_skip,
            np.cumsum([PATH_EMBEDDING_SHAPE[1], WORD_EMBEDDING_SHAPE[1]]),
        )
        grad_path_vectors = sequences.paths.gradient(
            grad_paths, PATH_EMBEDDING_SHAPE[0]
        )
        grad_word_vectors = (
            sequences.words.gradient(grad_words, WORD_EMBEDDING_SHAPE[0])
            + _WORD_DECAY * self.word_vectors
        )
        return [
            grad_path_vectors,
            grad_word_vectors,
            *grad_lstm,
            grad_logits @ features,
        ]


def train_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    max_bytes: int = 16 * 2**20,
    composed: int = 1500,
) -> BlockLabeller:
    """Train a labeller on a DataFrame of ``html`` pages without manual annotations.

    Takes a hash-based sample of whole pages, capped at ``max_pages`` and ``max_bytes``. The training set consists of
    the sampled pages with article landmarks, plus ``composed`` synthetic pages that reuse their words in varied
    layouts, with and without such markup. For annotated pages, call :meth:`BlockLabeller.fit` instead.
    """
    sample_df = limit_by_bytes(
        sample_rows(pages.select("page_id", "html"), max_pages, "page_id"),
        "html",
        max_bytes,
    )
    labelled_pages = [
        page
        for html in sorted({row.html or "" for row in sample_df.collect()})
        if (page := label_by_landmarks(html))
    ]
    words = [
        word
        for blocks, _ in labelled_pages
        for block in blocks
        for word in block.text.split()
    ]
    return BlockLabeller.fit(labelled_pages + generate_synthetic_pages(words, composed))


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, separator: str = " "
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and its ``n_chars`` for each input row.

    Blocks labelled as main text are joined with ``separator`` in page order. Scripts, styles, comments, form
    controls and hidden elements are always excluded. Unclosed and unmatched tags are tolerated at any depth.
    Pages that are null, empty or have no main text yield an empty string. Empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        page_blocks = [split_blocks(html) for html in batch["html"].to_pylist()]
        main_blocks = (
            compress(blocks, labels)
            for blocks, labels in zip(
                page_blocks, labeller.label(page_blocks), strict=True
            )
        )
        return [
            batch["page_id"],
            batch["url"],
            [separator.join(block.text for block in blocks) for blocks in main_blocks],
        ]

    typed_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    return map_texts(
        typed_df, extract_batch, "page_id long, url string, text string", "html"
    ).withColumn("n_chars", length("text").cast("long"))


def _extract_numeric_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute per-block features: length, link density, distance from the previous block and ancestor statistics."""
    total_prose = 1 + sum(len(block.text) * (1 - block.link_share) for block in page)
    containers = _find_nearest_ancestors(page, lambda element: element.blocks > 1)
    title_containers = {
        container
        for block, container in zip(page, containers, strict=True)
        if "h1" in block.path and not block.link_share
    }
    title_ancestors = _find_nearest_ancestors(page, title_containers.__contains__)
    boilerplate_ancestors = _find_nearest_ancestors(
        page, lambda element: not BOILERPLATE_NAMES.isdisjoint(element.names)
    )
    article_ancestors = _find_nearest_ancestors(
        page, lambda element: not ARTICLE_NAMES.isdisjoint(element.names)
    )
    block_contexts = zip(
        page,
        containers,
        title_ancestors,
        boilerplate_ancestors,
        article_ancestors,
        strict=True,
    )
    return [
        (
            1,
            math.log(min(len(block.text), 1000)) / 2 - 2,
            block.link_share,
            block.text[-1] in ".!?",
            block.text[0] == "©",
            math.log1p(block.closed),
            len(block.text) * (1 - block.link_share) / total_prose,
            container.prose / total_prose,
            container.blocks / len(page),
            (container.parent or container).prose / total_prose,
            2 * (title_ancestor in title_containers) - bool(title_containers),
            title_ancestor.prose / total_prose,
            3 * (boilerplate_ancestor.blocks < len(page)),
            boilerplate_ancestor.prose / total_prose,
            2 * (article_ancestor.depth > boilerplate_ancestor.depth),
        )
        for block, container, title_ancestor, boilerplate_ancestor, article_ancestor in block_contexts
    ]


def _find_nearest_ancestors(
    page: Sequence[Block], predicate: Callable[[Element], bool]
) -> list[Element]:
    """Return each block's nearest ancestor matching ``predicate``, falling back to the root."""
    cache: dict[Element, Element] = {}
    for block in page:
        element, visited = block.holder, []
        while element not in cache and element.parent and not predicate(element):
            visited.append(element)
            element = element.parent
        cache.update(dict.fromkeys([*visited, element], cache.get(element, element)))
    return [cache[block.holder] for block in page]
