"""Tests for parity with the SentencePiece library's unigram encoder and for lossless round trips."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from caregrid.llm import queries
from caregrid.llm.sentence_pieces import Vocabulary, decode_documents, encode_documents
from caregrid.llm.trie import DoubleArrayTrie
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, get_data_dir

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.piece_vocabulary()


@settings(database=None, deadline=None)
@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4)),
    st.text("ab\x00ÿc", min_size=1, max_size=30),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    entries = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    starts = np.arange(len(data))
    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    expected = [
        (start, start + len(key), key_id)
        for start in starts
        for key, key_id in entries.items()
        if data.startswith(key, start)
    ]
    assert list(zip(*matches, strict=True)) == sorted(expected)


def test_encode_uses_optimal_segmentation_and_byte_fallback():
    scores = {"▁": -1, "a": -5, "b": -5, "c": -5, "▁ab": -3, "▁a": -2, "bc": -2}
    pieces = ["<unk>", *scores, *BYTE_TOKENS]
    [ids] = (
        Vocabulary.of(pieces, [0, *scores.values(), *[0] * 256], 0)
        .encode(pa.array(["abc ab é"]))
        .to_pylist()
    )
    assert [pieces[token_id] for token_id in ids] == [
        "▁a",
        "bc",
        "▁ab",
        "▁",
        "<0xC3>",
        "<0xA9>",
    ]
    with pytest.raises(ValueError, match="byte pieces"):
        Vocabulary.of(["<unk>", "a"], [0, -1], 0)


def test_token_ids_match_sentencepiece_unigram_encoder(vocabulary, tmp_path):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL), "rb"
    ) as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores, strict=True):
        # Multiples of 1/8 sum exactly even in the library's float32, so both encoders break ties the same way.
        piece.score = round(score * 8) / 8 if piece.type == piece.NORMAL else 0
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = pq.read_table(f"{get_data_dir('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        "Hello,   wide world!\n\tΚαλημέρα 世界 🦜 12345",
        "  two  ",
        "aaaaaaaaaaaaaaaaaaaaaaa",
    ]
    expected = SentencePieceProcessor(str(path)).encode(texts)
    assert Vocabulary.load(str(path)).encode(pa.array(texts)).to_pylist() == expected


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a\n<s>"), min_size=1))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_decode_handles_special_and_invalid_token_ids(vocabulary):
    ids = pa.array(
        [None, [], [1, 2], [0], [None, -1, 10**6], [vocabulary.byte_ids[0xC3]]],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(ids).to_pylist() == [None, "", "", "⁇ ", "⁇  ⁇  ⁇ ", "�"]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, "long text " * 300_000),
    ]
    encoded_df = encode_documents(documents(spark, rows), vocabulary)
    assert encoded_df.filter(
        "NOT round_trip OR n_tokens != coalesce(array_size(ids), 0)"
    ).isEmpty()
    assert_rows_equal(decode_documents(encoded_df, vocabulary), rows)
    assert decode_documents(
        encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_sentence_pieces_query_encodes_every_document(spark):
    encoded_df = queries.sentence_pieces(spark, get_data_dir("sf0.01"))
    assert_rows_equal(encoded_df.groupBy("round_trip").count(), [(True, 1000)])
