"""Compute exact token counts for texts of any length by aligning overlapping chunks.

Long texts are split into overlapping chunks, which separate tasks encode with offsets. Adjacent
encodings are then merged at a stable boundary: a position in their overlap, away from both chunk
edges, where both have a pre-token boundary and agree on all surrounding tokens and offsets.

This is sufficient for tokenizers that normalise locally, pre-tokenize from left to right and encode
each pre-token independently. By induction from the start of the text, the left chunk is correct up
to the boundary, and the right chunk matches the full-text tokenization from there on.
"""

import os
import string
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from chatledger.llm.frames import (
    digest,
    restore_columns,
    stash_columns,
    get_shuffle_partitions,
    sanitize_text,
)
from chatledger.llm.tasks import (
    sizes_to_bounds,
    map_batches,
    run_bounds,
    make_text_udf,
    slice_texts,
)
from chatledger.llm.words import WordCache, split_words
from chatledger.operators.joins import lookup_join, union_by_name, semi_join
from chatledger.workspace import materialize

_WIDENING_FACTOR = 8
# An encoding uses about 100 times as much memory as its text.
_ENCODED_BYTES = 1 << 16
_SLICE_BYTES = 1 << 22
# Sample words that tokenizers tend to merge with adjacent words or whitespace.
_PROBE_TEXTS = ["", "of", "The", "'s", "12", "?!", "\u0301e", "ΑΣ", "語"]


@dataclass
class ChunkEncoder:
    """Wraps a tokenizer loaded from JSON, without truncating, padding or adding special tokens."""

    definition: str

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, built once per worker."""
        # Each task has a single core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def margin(self) -> int:
        """The distance from a chunk edge within which a truncated special token may be tokenized incorrectly."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return max((len(token.content) for token in added_tokens), default=1)

    @cached_property
    def word_counts(self) -> WordCache | None:
        """A per-word token count cache.

        None unless probing shows that the tokenizer drops whitespace and encodes each word independently.
        """
        words = [
            *_PROBE_TEXTS,
            *(
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ),
        ]

        def encode(text: str) -> list[int]:
            return self.tokenizer.encode(text, add_special_tokens=False).ids

        texts = (
            sep.join([outer, word, outer])
            for outer, sep, word in product(_PROBE_TEXTS, string.whitespace, words)
        )
        is_separable = all(
            encode(text) == [id for word in text.split() for id in encode(word)]
            for text in texts
        )
        return (
            WordCache(self._lengths, pa.int32(), _ENCODED_BYTES)
            if is_separable
            else None
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens in single-chunk texts, using cached per-word counts when they give exact results."""
        if not self.word_counts:
            lengths = [
                self._lengths(texts[row_slice])
                for row_slice in slice_texts(texts, _ENCODED_BYTES)
            ]
            return pa.concat_arrays(lengths).cast(pa.int64())
        words = split_words(texts)
        return pa.array(
            np.diff(
                sizes_to_bounds(self.word_counts(words.strings()).to_numpy())[
                    words.bounds
                ]
            )
        )

    def _lengths(self, texts: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(map(len, encodings), pa.int32())

    def boundaries(self, encoding: Encoding, start: int, end: int) -> dict[int, int]:
        """Map each pre-token boundary in a span of a chunk to the number of tokens before it.

        Each key hashes the token IDs and span-relative offsets of the two adjacent pre-tokens. The
        first and last pre-tokens in the span are excluded because they may be truncated.
        """
        offsets = encoding.offsets
        token_span = slice(bisect_left(offsets, (start,)), bisect_left(offsets, (end,)))
        if token_span.start >= token_span.stop:
            return {}
        word_bounds = run_bounds(np.array(encoding.word_ids[token_span]))
        tokens = np.column_stack(
            [np.array(offsets[token_span]) - start, encoding.ids[token_span]]
        )
        left_starts = word_bounds[1:-3]
        splits = word_bounds[2:-2]
        right_ends = word_bounds[3:-1]
        is_interior = (tokens[left_starts, 0] >= self.margin) & (
            tokens[right_ends - 1, 1] <= end - start - self.margin
        )
        return {
            xxhash.xxh3_64_intdigest(tokens[left:right].tobytes(), seed=split - left)
            >> 1: token_span.start + split
            for left, split, right in np.column_stack(
                [left_starts, splits, right_ends]
            )[is_interior].tolist()
        }


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text encoded without adding special tokens.

    Chunks start every ``chunk_chars`` characters and overlap by ``overlap`` characters. If any overlap
    has no stable boundary, the text is retried with wider overlaps, in the worst case as a single chunk.

    Returns one row per input row, regardless of the other columns. Null and empty texts have 0 tokens,
    duplicate long texts are encoded once, and an existing ``n_tokens`` column is replaced.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    encoder = ChunkEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    df = stash_columns(docs, text=sanitize_text(text))
    is_long = F.octet_length("text") > chunk_chars + overlap
    count_udf = make_text_udf(docs.sparkSession, encoder.count, "long", _SLICE_BYTES)
    short_counts = df.filter(~is_long).withColumn("tokens", count_udf("text"))
    long_docs = df.filter(is_long).withColumn("digest", digest(F.col("text")))

    pending = long_docs.select("digest", "text")
    aligned_counts = []
    while True:
        counts = materialize(
            _merge_chunk_counts(
                _encode_chunks(
                    _split_into_chunks(pending, max(chunk_chars, overlap), overlap),
                    encoder,
                )
            )
        )
        aligned_counts.append(counts.filter("aligned").select("digest", "tokens"))
        failed = counts.filter("NOT aligned")
        if failed.isEmpty():
            break
        pending = semi_join(long_docs.select("digest", "text"), failed, ["digest"])
        overlap = overlap * _WIDENING_FACTOR
    long_counts = lookup_join(
        long_docs.drop("text"), union_by_name(aligned_counts), ["digest"]
    )
    return restore_columns(
        union_by_name([short_counts, long_counts]), docs, {"n_tokens": F.col("tokens")}
    )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into deduplicated chunks, with the ``head`` and ``tail`` overlap sizes in characters."""

    def split_batch(batch: pa.RecordBatch):
        for text_digest, text in zip(
            batch["digest"].to_pylist(), batch["text"].to_pylist()
        ):
            starts = range(0, max(len(text) - overlap, 1), stride)
            overlaps = [overlap] * (len(starts) - 1)
            yield {
                "digest": [text_digest] * len(starts),
                "chunk": range(len(starts)),
                "head": [0, *overlaps],
                "tail": [*overlaps, 0],
                "text": [text[start : start + stride + overlap] for start in starts],
            }

    chunks = map_batches(
        texts, split_batch, "digest binary, chunk int, head int, tail int, text string"
    )
    # Use a fixed partition count, since encoding is far more expensive than the data size suggests.
    return chunks.distinct().repartition(
        get_shuffle_partitions(texts), "digest", "chunk"
    )


def _encode_chunks(chunks: DataFrame, encoder: ChunkEncoder) -> DataFrame:
    """Encode each chunk and emit two rows, one for its head overlap and one for its tail overlap.

    ``drops`` maps each candidate boundary to the number of tokens discarded by merging there.
    """
    broadcast_encoder = chunks.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch):
        for chunk in batch.to_pylist():
            size = len(chunk["text"])
            encoding = broadcast_encoder.value.tokenizer.encode(
                chunk["text"], add_special_tokens=False
            )
            head_boundaries = broadcast_encoder.value.boundaries(
                encoding, 0, chunk["head"]
            )
            tail_boundaries = broadcast_encoder.value.boundaries(
                encoding, size - chunk["tail"], size
            )
            yield {
                "digest": [chunk["digest"]] * 2,
                "seam": [chunk["chunk"], chunk["chunk"] + 1],
                "tokens": [len(encoding), 0],
                "drops": [
                    head_boundaries,
                    {
                        key: len(encoding) - offset
                        for key, offset in tail_boundaries.items()
                    },
                ],
            }

    return map_batches(
        chunks,
        encode_batch,
        "digest binary, seam int, tokens long, drops map<long, int>",
    )


def _merge_chunk_counts(chunk_edges: DataFrame) -> DataFrame:
    """Compute each text's total ``tokens``. The count is only valid if all its overlaps are ``aligned``."""
    left, right = F.get("drops", 0), F.get("drops", 1)
    common_boundary = F.array_min(
        F.array_intersect(F.map_keys(left), F.map_keys(right))
    )
    overcount = F.when(right.isNull(), 0).otherwise(
        left[common_boundary] + right[common_boundary]
    )
    return (
        chunk_edges.groupBy("digest", "seam")
        .agg(F.sum("tokens").alias("tokens"), F.collect_list("drops").alias("drops"))
        .groupBy("digest")
        .agg(
            F.sum(F.col("tokens") - overcount).alias("tokens"),
            F.every(overcount.isNotNull()).alias("aligned"),
        )
    )
