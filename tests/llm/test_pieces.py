"""Tests that encoding matches the SentencePiece library and decoding restores the original text."""

import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chatledger.llm.piece_lattice import Lattice
from chatledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from chatledger.llm.queries import PIECE_MODEL, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(get_vocabulary_path(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL))


def build_unigram_model(piece_scores: dict[str, float]) -> bytes:
    """Serialise a minimal SentencePiece unigram model, without byte fallback, to protobuf bytes."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, 2),
        *[(piece, score, 1) for piece, score in piece_scores.items()],
    ]
    return b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in entries
    )


@given(
    st.text("ab\x00", max_size=80),
    st.sets(st.text("ab\x00", min_size=1, max_size=17), min_size=1),
)
@settings(deadline=None)
def test_suffix_array_finds_all_occurrences(text, pieces):
    pieces = sorted(pieces | {text[3:20]} - {""})
    lattice = Lattice([piece.encode() for piece in pieces], [0] * len(pieces))
    actual = zip(*lattice.occurrences(np.frombuffer(text.encode(), np.uint8)))
    expected = [
        (pos, piece_id)
        for pos in range(len(text))
        for piece_id, piece in enumerate(pieces)
        if text.startswith(piece, pos)
    ]
    assert sorted(actual) == expected


@given(
    st.lists(
        st.text() | st.text(" \nthein=-▁é", max_size=80) | st.text(" a", max_size=80),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=60)
def test_bpe_ids_match_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@given(
    st.lists(
        st.lists(st.integers(0, 130) | st.integers(259, 31_999), max_size=9),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None)
def test_decoding_matches_sentencepiece(codec, library, id_lists):
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_repeated_character_merges_match_sentencepiece(codec, library):
    texts = [
        char * length + suffix
        for char in " =a\n"
        for length in (*range(1, 40), 5000)
        for suffix in ("", "x")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("across_words", [[], ["a▁b"]])
def test_unigram_ids_match_sentencepiece(across_words):
    rng = Random(2)
    pieces = {"".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(60)}
    pieces = sorted(
        pieces | {"▁" + piece for piece in sorted(pieces)[::3]} | {"▁", *across_words}
    )
    model = build_unigram_model(
        {piece: -rng.randrange(1024, 9000) / 1024 for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aabbé  ?語", k=rng.randrange(60))) for _ in range(200)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_dataframe_encode_decode_round_trip(spark):
    model_path = get_vocabulary_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        documents(spark, [*EDGE_CASE_TEXTS, "a▁b"]), model_path
    ).drop("text")
    expected = [(text or "", True) for text in EDGE_CASE_TEXTS] + [("a b", False)]
    assert (
        collect_by_id(decode_pieces(encoded_df, model_path), "text", "round_trip")
        == expected
    )


def test_invalid_ids_decode_to_null(spark):
    id_lists = [None, [None], [-1], [32_000], [], [1, 2]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<long>"
    )
    assert collect_by_id(
        decode_pieces(encoded_df, get_vocabulary_path(PIECE_MODEL)), "text"
    ) == [None] * 4 + ["", ""]
