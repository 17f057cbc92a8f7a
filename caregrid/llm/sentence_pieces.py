"""Lossless SentencePiece encoding and decoding with the unigram model (Kudo, 2018)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caregrid.llm.arrays import (
    enumerate_runs,
    time_major_order,
    offsets,
    slice_by_weight,
    to_lists,
)
from caregrid.llm.frames import (
    CHUNK_BYTES,
    select_document_columns,
    map_texts,
    text_chunks,
)
from caregrid.llm.texts import to_binary_column, flatten_bytes
from caregrid.llm.trie import DoubleArrayTrie

# SentencePiece conventions: the space marker, the decoded text of an unknown id, and the penalty for an
# out-of-vocabulary character relative to the lowest-scoring piece.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0

_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces and their log scores. ``surfaces`` maps ids to bytes, with a final entry for unknown ids."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    joined_bytes: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a SentencePiece model file with byte fallback. Its normalisation rules are not applied.

        BPE models store negated ranks instead of log probabilities. These are converted to
        log probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            scores = [
                -math.log((min(abs(score), len(ids)) + 1) * math.log(len(ids)))
                for score in scores
            ]
        is_special = [
            model.is_control(piece_id) or model.is_unused(piece_id) for piece_id in ids
        ]
        return cls.of(
            [
                "" if is_special[piece_id] else model.id_to_piece(piece_id)
                for piece_id in ids
            ],
            scores,
            model.unk_id(),
        )

    @classmethod
    def of(
        cls, pieces: Sequence[str], scores: Sequence[float], unknown_id: int
    ) -> "Vocabulary":
        """Build a vocabulary from pieces in id order: ``<0x00>`` to ``<0xFF>`` for bytes, empty for control ids."""
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece and piece_id != unknown_id
        }
        byte_ids = [piece_to_id.pop(f"<0x{byte:02X}>", None) for byte in range(256)]
        if None in byte_ids:
            raise ValueError(
                "the vocabulary lacks byte pieces, so it cannot encode every text"
            )
        entries = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece, piece_id in piece_to_id.items()
        }
        surfaces = {piece_id: piece for piece, piece_id in entries.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces |= dict.fromkeys((unknown_id, len(pieces)), UNKNOWN_TEXT.encode())

        scores = np.array(scores, np.float64)
        fallback_score = (
            scores[list(piece_to_id.values())].min(initial=0) - FALLBACK_PENALTY
        )
        scores[byte_ids] = np.where(np.arange(256) & 0xC0 == 0x80, 0, fallback_score)
        joined_bytes = np.zeros(2**16, bool)
        joined_bytes[
            [
                first << 8 | second
                for piece in entries
                for first, second in pairwise(piece)
            ]
        ] = True
        surface_array = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(pieces) + 1)],
            pa.large_binary(),
        )
        return cls(
            DoubleArrayTrie.of(entries),
            scores,
            np.array(byte_ids),
            surface_array,
            joined_bytes,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text's highest-scoring segmentation."""
        texts = texts.cast(pa.string())
        data, bounds = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            ).fill_null("")
        )
        # A byte pair that occurs in no piece is always a token boundary. Splitting there gives short segments,
        # mostly words, which repeat often enough that it is faster to encode each distinct segment once.
        split_points = np.ones(len(data) + 1, bool)
        split_points[1:-1] = ~self.joined_bytes[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        split_points[bounds] = True
        split_points = np.flatnonzero(split_points)
        segments = to_binary_column(data, split_points).dictionary_encode()
        encoded_chunks = [
            self._viterbi(segments.dictionary[chunk])
            for chunk in text_chunks(segments.dictionary, _LATTICE_BYTES)
        ]
        pieces = (
            pa.chunked_array(encoded_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            pieces.offsets.take(np.searchsorted(split_points, bounds)),
            pieces.values,
            mask=texts.is_null(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_index = len(self.surfaces) - 1
        data, bounds = flatten_bytes(
            self.surfaces.take(
                np.where(
                    (flat_ids < 0) | (flat_ids > unknown_index), unknown_index, flat_ids
                )
            )
        )
        byte_strings = to_binary_column(
            data, bounds[offsets(ids.value_lengths().fill_null(0).to_numpy())]
        ).to_pylist()
        texts = [
            text.removeprefix(b" ").decode(errors="replace") for text in byte_strings
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _viterbi(self, segments: pa.Array) -> pa.ListArray:
        """Find the best path through each segment's piece lattice, advancing all segments one byte per step."""
        data, bounds = flatten_bytes(segments)
        lengths = np.diff(bounds)
        segment_ids, _ = enumerate_runs(lengths)
        order, step_bounds = time_major_order(lengths)
        start_indices, ends, ids = self.trie.matches(
            data, order, bounds[segment_ids[order] + 1]
        )

        # A segment of n bytes has n + 1 nodes. ``best_pieces`` and ``backpointers`` hold each node's best incoming edge.
        nodes = order + segment_ids[order]
        start_nodes = bounds[:-1] + np.arange(len(lengths))
        sources = nodes[start_indices]
        targets = ends + segment_ids[ends - 1]
        best_scores = np.full(len(data) + len(lengths), -np.inf)
        best_scores[start_nodes] = 0
        best_pieces, backpointers = np.full((2, len(best_scores)), -1)

        def relax_edges(
            source: np.ndarray, target: np.ndarray, piece: np.ndarray
        ) -> None:
            score = best_scores[source] + self.scores[piece]
            improved = (score > best_scores[target]).nonzero()[0]
            target = target[improved]
            best_scores[target], best_pieces[target], backpointers[target] = (
                score[improved],
                piece[improved],
                source[improved],
            )

        fallback_ids = self.byte_ids[data[order]]
        for (start, end), (low, high) in zip(
            pairwise(step_bounds),
            pairwise(np.searchsorted(start_indices, step_bounds)),
            strict=True,
        ):
            relax_edges(sources[low:high], targets[low:high], ids[low:high])
            relax_edges(nodes[start:end], nodes[start:end] + 1, fallback_ids[start:end])

        on_path = np.zeros(len(best_scores), bool)
        node = start_nodes + lengths
        while len(node := node[backpointers[node] >= 0]):
            on_path[node] = True
            node = backpointers[node]
        return to_lists(
            np.add.reduceat(on_path, start_nodes, dtype=np.int64),
            best_pieces[on_path].astype(np.int32),
        )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    A space marker is prepended and replaces each space. The text is then segmented to maximise the sum of log
    scores, with ties going to the longer final piece. Out-of-vocabulary characters, including a literal marker,
    fall back to one id per byte. ``round_trip`` is true if the ids decode to the original text. An empty text
    has no ids; a null text has null ids and 0 tokens. Empty input returns an empty DataFrame.
    """

    def encode(batch: pa.RecordBatch) -> list:
        ids = vocabulary.encode(batch["text"])
        round_trip = pc.equal(vocabulary.decode(ids), batch["text"]).fill_null(True)
        return [batch["doc_id"], ids, ids.value_lengths().fill_null(0), round_trip]

    return map_texts(
        select_document_columns(documents),
        encode,
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean",
        "text",
        2 * CHUNK_BYTES,
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. A null ``ids`` array decodes to null.

    Control ids are skipped, null or out-of-vocabulary ids decode to " ⁇ ", and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text": vocabulary.decode(batch["ids"][chunk]),
                    }
                )

    return encoded.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode, "doc_id long, text string"
    )
