"""Exact substring deduplication: remove every long word sequence that occurs more than once in a corpus.

Repeats are detected with suffix trees, after a lossless prefilter discards most of the corpus. Each
window selects its minimum-hash n-gram (minimizer) as an anchor. Identical windows have identical
anchors, so a window whose anchor occurs only once is unique and does not need to be shuffled. The
remaining windows are merged into passages, which are deduplicated before the trees are built.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.frames import digest, restore_columns, stash_columns, sanitize_text
from chatledger.llm.suffix_trees import find_maximal_repeats
from chatledger.llm.tasks import sizes_to_bounds, map_batches, run_bounds, make_text_udf
from chatledger.llm.words import Words, doubling_lengths, ngram_hashes, split_words
from chatledger.operators.joins import lookup_join
from chatledger.workspace import IntermediateTables, materialize

_RESULT_SCHEMA = "kept_text string, n_words long, n_removed long, repeats array<struct<start long, end long>>"


def remove_repeats(
    docs: DataFrame, window: int = 35, text: str = "text", group_suffixes: int = 500_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed,
    including those within a single document, and repeats are detected on the original input. Adds or
    replaces ``kept_text`` (the remaining words, joined by single spaces), ``n_words``, ``n_removed``
    and ``repeats`` (the maximal removed spans, as half-open ranges of word indices).

    Returns one row per input row. IDs are ignored, so duplicate rows count as repeats of each other.
    Null text has no words, and no words are removed from a text shorter than the window.
    """
    df = stash_columns(
        docs, text=sanitize_text(text), digest=digest(sanitize_text(text))
    )
    with IntermediateTables(docs.sparkSession) as tables:
        occurrences = tables.store(
            _find_candidate_passages(tables, df.select("digest", "text"), window)
        )
        distinct_passages = occurrences.groupBy("content").agg(
            F.first("text").alias("text"),
            F.first("windows").alias("windows"),
            (F.count("*") > 1).alias("copied"),
        )
        passages_with_ids = distinct_passages.withColumn(
            "passage", F.monotonically_increasing_id()
        )
        passages, totals = tables.store_with(
            passages_with_ids, windows=F.sum("windows")
        )
        repeats = find_maximal_repeats(
            passages.select("passage", "text", "copied"),
            window,
            totals["windows"] or 0,
            group_suffixes,
        )
        content_repeats = repeats.join(passages.select("passage", "content"), "passage")
        matches = lookup_join(
            occurrences.select("digest", "offset", "content"),
            content_repeats,
            ["content"],
            "inner",
        )
        doc_spans = matches.withColumns(
            {bound: F.col(bound) + F.col("offset") for bound in ("start", "end")}
        )
        spans = materialize(_group_spans_by_text(doc_spans))
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, _RESULT_SCHEMA)
    cleaned = lookup_join(df, spans, ["digest"]).withColumn(
        "result", remove_spans_udf("text", "spans")
    )
    field_names = cleaned.schema["result"].dataType.names
    return restore_columns(
        cleaned, docs, {name: F.col("result")[name] for name in field_names}
    )


def _find_candidate_passages(
    tables: IntermediateTables, texts: DataFrame, window: int
) -> DataFrame:
    """Find passages of consecutive windows whose anchors occur more than once.

    Each row has the passage's ``text``, word ``offset``, number of ``windows`` and ``content`` hash.
    """
    anchors = map_batches(
        texts,
        partial(_find_anchors, window),
        "digest binary, anchor long, start int, end int",
    )
    anchors = tables.store(anchors)
    repeated_anchors = tables.store(
        anchors.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    candidate_spans = tables.store(
        _group_spans_by_text(anchors.join(repeated_anchors, "anchor", "left_semi"))
    )
    tables.release(anchors, repeated_anchors)
    passages = map_batches(
        lookup_join(texts, candidate_spans, ["digest"], "inner"),
        partial(_extract_passages, window),
        "digest binary, offset int, windows long, text string",
    )
    return passages.withColumn("content", digest(F.col("text")))


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect the distinct spans of each text, packed as ``start << 32 | end``."""
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    return spans.groupBy("digest").agg(F.collect_set(packed).alias("spans"))


def _find_anchors(window: int, batch: pa.RecordBatch):
    """Yield each anchor occurrence with the range of start positions of the windows that selected it."""
    words = split_words(batch["text"])
    ngram_size = window // 3 + 1
    ngrams = ngram_hashes(words.hashes(), ngram_size)
    # Pack the position into the low bits so the sliding minimum also gives the argmin.
    minima = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    for next_width in doubling_lengths(window - ngram_size + 1)[1:]:
        minima = np.minimum(minima, np.roll(minima, width - next_width))
        width = next_width
    starts = np.flatnonzero(words.room() >= window)
    anchor_positions = minima[starts].astype(np.uint32)
    bounds = run_bounds(anchor_positions)
    row_indices, offsets = words.locate(starts[bounds[:-1]])
    yield {
        "digest": batch["digest"].take(row_indices),
        "anchor": ngrams[anchor_positions[bounds[:-1]]].view(np.int64),
        "start": offsets,
        "end": offsets + np.diff(bounds),
    }


def _extract_passages(window: int, batch: pa.RecordBatch):
    words = split_words(batch["text"])
    starts, ends = _find_marked_spans(words, _span_mask(words, batch["spans"]))
    row_indices, offsets = words.locate(starts)
    byte_ranges = zip(words.starts[starts], words.ends[ends + window - 2])
    texts = [words.data[start:end].tobytes() for start, end in byte_ranges]
    yield {
        "digest": batch["digest"].take(row_indices),
        "offset": offsets,
        "windows": ends - starts,
        "text": texts,
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    is_removed = _span_mask(words, spans)
    starts, ends = _find_marked_spans(words, is_removed)
    _, offsets = words.locate(starts)
    removed_spans = pa.StructArray.from_arrays(
        [offsets, offsets + ends - starts], ["start", "end"]
    )
    columns = {
        "kept_text": words.joined(~is_removed),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_bounds(is_removed)[words.bounds]),
        "repeats": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), removed_spans
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _span_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by their text's packed spans."""
    packed = spans.flatten().to_numpy()
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    size = len(words.starts) + 1
    start_counts = np.bincount(text_offsets + (packed >> 32), minlength=size)
    end_counts = np.bincount(text_offsets + (packed & 0xFFFFFFFF), minlength=size)
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _find_marked_spans(words: Words, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of words selected by ``mask``, split at text boundaries."""
    bounds = run_bounds(mask, words.owners())
    runs = np.flatnonzero(mask[bounds[:-1]])
    return bounds[runs], bounds[runs + 1]
