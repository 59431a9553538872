"""Encode text to SentencePiece token IDs and decode IDs back to text.

Segmentation is implemented in ``piece_lattice`` and produces the same IDs as the ``sentencepiece``
library for BPE and unigram models. The library is only used to load the vocabulary and normalise text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chatledger.llm.frames import restore_columns, stash_columns, sanitize_text
from chatledger.llm.piece_lattice import GAP, SEPARATOR, Lattice, MergeLattice
from chatledger.llm.tasks import sizes_to_bounds, concat_ranges, make_text_udf
from chatledger.llm.words import WordCache, strings_from_bytes, text_bytes

_SPACE_MARK = "▁"
# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX, _TRIM_SPACES = 3, 24, 3, 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_SLICE_BYTES = 1 << 21
_INDEX_BYTES = 1 << 17


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        fields = defaultdict(list)
        for field_number, value in _fields(model_proto):
            fields[field_number].append(value)
        trainer, normalizer = (
            dict(_fields(b"".join(fields[spec]))) for spec in (_TRAINER, _NORMALIZER)
        )
        types = [
            dict(_fields(message)).get(_TYPE, _NORMAL) for message in fields[_PIECES]
        ]
        lattice_cls = {_UNIGRAM: Lattice, _BPE: MergeLattice}.get(
            trainer.get(_TYPE, _UNIGRAM)
        )
        if (
            not lattice_cls
            or trainer.get(_SPACE_AS_SUFFIX)
            or set(types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(
                "The model must be unigram or BPE, with leading spaces and no user-defined pieces."
            )

        tokens = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(len(types))
        ]
        pieces = [
            token.encode() if type_ == _NORMAL else b""
            for token, type_ in zip(tokens, types)
        ]
        self._lattice = lattice_cls(
            pieces, [processor.get_score(piece_id) for piece_id in range(len(types))]
        )
        self._by_word = not any(b" " in piece.lstrip(b" ") for piece in pieces)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._byte_fallback = _BYTE in types
        self._control = np.array(types) == _CONTROL
        strip_prefix = normalizer.get(_DUMMY_PREFIX, True) or normalizer.get(
            _TRIM_SPACES, True
        )
        self._opens_with_prefix = np.array(
            [bool(strip_prefix) and piece.startswith(b" ") for piece in pieces]
        )
        surfaces = [
            bytes.fromhex(token[3:5]) if type_ == _BYTE else piece
            for token, type_, piece in zip(tokens, types, pieces)
        ]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._ids_of = WordCache(self._segment, pa.list_(pa.int32()), _INDEX_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to IDs. If no piece spans two words, each distinct word is segmented only once."""
        normalized = [
            text.replace(_SPACE_MARK, " ")
            for text in self._library.normalize(texts.to_pylist())
        ]
        data, offsets = text_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        ids = self._ids_of(strings_from_bytes(data, bounds))
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(bounds, offsets)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of valid IDs to text, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        keep = ~self._control[flat_ids]
        flat_ids = flat_ids[keep]
        bounds = sizes_to_bounds(keep)[
            sizes_to_bounds(pc.list_value_length(ids).to_numpy())
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._surfaces.take(flat_ids)), b""
        )
        starts = np.append(self._opens_with_prefix[flat_ids], False)[
            bounds[:-1]
        ].tolist()
        return pa.array(
            [
                text[start:].decode(errors="replace")
                for text, start in zip(joined.to_pylist(), starts)
            ]
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = text_bytes(
            pc.binary_join_element_wise(
                words.cast(pa.binary()), b"", bytes([SEPARATOR])
            )
        )
        starts, ends, pieces = self._lattice.segment(data)
        is_unknown = (pieces == GAP) & (data[starts] != SEPARATOR)
        # Encode unknown characters as bytes. Without byte fallback, consecutive ones collapse to one unknown ID.
        unknown_counts = (
            ends - starts if self._byte_fallback else ~np.roll(is_unknown, 1)
        )
        counts = np.where(is_unknown, unknown_counts, pieces != GAP).astype(np.int64)
        ids = np.repeat(pieces, counts)
        ids[ids == GAP] = self._byte_ids[
            data[concat_ranges(starts[is_unknown], counts[is_unknown])]
        ]
        return pa.ListArray.from_arrays(
            sizes_to_bounds(counts)[np.searchsorted(starts, offsets)],
            ids.astype(np.int32),
        )


@dataclass
class _BroadcastModel:
    """Serialised model for broadcasting. Each worker builds its codec once, on first use."""

    content: bytes

    @cached_property
    def codec(self) -> PieceCodec:
        return PieceCodec(self.content)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self.codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["ids", "round_trip"]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        return self.codec.decode(ids)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Encode each text, adding or replacing ``piece_ids``, ``n_pieces`` and ``round_trip``.

    No BOS or EOS IDs are added. ``round_trip`` indicates whether the IDs decode to the original text.
    It is false when the model's normalisation is lossy, e.g. for a literal U+2581. Returns one row
    per input row. Null text is treated as empty and produces no pieces.
    """
    model = _BroadcastModel(Path(model_file).read_bytes())
    encode_udf = make_text_udf(
        docs.sparkSession,
        model.encode,
        "ids array<int>, round_trip boolean",
        _SLICE_BYTES,
    )
    output_columns = {
        "piece_ids": F.col("encoded.ids"),
        "n_pieces": F.size("encoded.ids").cast("long"),
        "round_trip": F.col("encoded.round_trip"),
    }
    return restore_columns(
        stash_columns(docs, encoded=encode_udf(sanitize_text(text))),
        docs,
        output_columns,
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Decode a column of piece IDs, adding or replacing the ``text`` column.

    Control IDs are skipped. The result is null if the list is null or contains a null or out-of-range ID.
    """
    model = _BroadcastModel(Path(model_file).read_bytes())
    max_id = SentencePieceProcessor(model_proto=model.content).get_piece_size() - 1
    is_valid = F.forall(ids, lambda piece_id: piece_id.between(0, max_id))
    decode_udf = make_text_udf(df.sparkSession, model.decode, "string")
    decoded = decode_udf(
        F.when(is_valid, F.col(ids)).otherwise(F.array()).cast("array<int>")
    )
    return restore_columns(
        stash_columns(df, decoded=F.when(is_valid, decoded)),
        df,
        {text: F.col("decoded")},
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
