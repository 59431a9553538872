"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text, using
the reference's suffix automaton at one transition per byte. Encoding a phrase costs roughly the log
of the reference length, so the phrase count estimates the cross-entropy. The predicted language is
the one with the lowest phrase count weighted by that cost.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.frames import restore_columns, stash_columns, sanitize_text
from chatledger.llm.sampling import hash_sample
from chatledger.llm.tasks import (
    sizes_to_bounds,
    concat_ranges,
    ship_library,
    make_text_udf,
)
from chatledger.llm.words import split_terms, text_bytes

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Bytes per lane for vectorised parsing. Each lane starts a new phrase in every language.
_LANE_SIZE = 256
_PADDING = 0xFF
_PASSAGE_TERMS = 12
_SLICE_BYTES = 1 << 21
_MAX_REFERENCE_BYTES = 1 << 21


class SuffixAutomaton:
    """Suffix automaton of a reference text, stored as a transition table that restarts on a mismatch.

    A missing transition leads to a copy of the root's target state for that byte. These copies have
    the lowest state ids, so a low id marks the start of a new phrase.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        # Two extra columns: one for bytes not in the reference, and one for padding.
        self._width = len(alphabet) + 2
        self._columns = np.full(256, len(alphabet), np.uint8)
        self._columns[alphabet], self._columns[_PADDING] = (
            range(len(alphabet)),
            len(alphabet) + 1,
        )
        transitions = _build_transitions(reference.translate(self._columns.tobytes()))
        self._root = self._width - 1
        table = np.tile(
            np.arange(self._width, dtype=np.int32), (self._root + len(transitions), 1)
        )
        state, column, target = np.array(
            [(n, *edge) for n, row in enumerate(transitions) for edge in row.items()]
        ).T
        table[self._root + state, column] = self._root + target
        table[: len(alphabet)] = table[table[self._root, : len(alphabet)]]
        self._table = table.astype(np.min_scalar_type(len(table))).ravel()

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each lane (column of bytes)."""
        # Start each lane in the unknown-byte state, so its first byte begins a new phrase.
        state = np.full(lanes.shape[1], self._root - 1)
        count = np.zeros(lanes.shape[1], np.int32)
        for columns in self._columns.take(lanes):
            state = self._table.take(state * np.intp(self._width) + columns)
            count += state < self._root
        return count


@dataclass
class LanguageModel:
    """The normalised reference text of each language. Each worker builds the automata from them once."""

    references: dict[str, bytes]

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(reference) for reference in self.references.values()]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted ``lang`` and its ``score`` for each text."""
        is_scorable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.references)
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if is_scorable.any():
            phrase_counts = self.normalised_phrases(texts.filter(is_scorable))
            langs[is_scorable] = np.array(list(self.references), object)[
                phrase_counts.argmin(axis=0)
            ]
            # Assume each extra phrase makes a language ten times less likely.
            scores[is_scorable] = 1 / (
                10.0 ** (phrase_counts.min(axis=0) - phrase_counts)
            ).sum(axis=0)
        return pa.StructArray.from_arrays([langs, scores], ["lang", "score"])

    def normalised_phrases(self, texts: pa.Array) -> np.ndarray:
        """Return phrase counts by language and text, scaled to remove the bias towards longer references."""
        data, offsets = text_bytes(_normalise(texts))
        lane_counts = np.diff(offsets) // _LANE_SIZE + 1
        lane_bounds = sizes_to_bounds(lane_counts)
        lanes = np.full(lane_bounds[-1] * _LANE_SIZE, _PADDING, np.uint8)
        lanes[concat_ranges(lane_bounds[:-1] * _LANE_SIZE, np.diff(offsets))] = data
        lanes = np.ascontiguousarray(lanes.reshape(-1, _LANE_SIZE).T)
        phrase_counts = [
            np.add.reduceat(automaton.phrases(lanes), lane_bounds[:-1])
            for automaton in self._automata
        ]
        cost = np.log([len(reference) + 1 for reference in self.references.values()])
        return np.array(phrase_counts) * (cost / cost.mean())[:, None]


def train_language_model(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    sample_docs: int = 400,
    reference_bytes: int = 32_000,
) -> LanguageModel:
    """Build a reference text of up to ``reference_bytes`` per language from ``sample_docs`` documents.

    Sampling takes the documents with the smallest hashes, so it is deterministic. Rows with a null
    language or no letters are ignored. Every worker holds all automata in memory, so references
    totalling more than 2 MB are rejected.
    """
    ship_library(docs.sparkSession)
    labelled = docs.select(F.col(lang).cast("string"), sanitize_text(text)).toDF(
        "lang", "text"
    )
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample = hash_sample(
        valid_docs,
        sample_docs,
        per="lang",
        most_groups=_MAX_REFERENCE_BYTES // reference_bytes,
    )

    def build_group_reference(group: pa.Table) -> pa.Table:
        content = _build_reference(group["text"].combine_chunks(), reference_bytes)
        return pa.table({"lang": group["lang"][:1], "reference": [content]})

    references = sample.groupBy("lang").applyInArrow(
        build_group_reference, "lang string, reference binary"
    )
    reference_rows = sorted(references.filter(F.length("reference") > 0).collect())
    return LanguageModel({name: bytes(content) for name, content in reference_rows})


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, predicted from the full text only, and its ``score`` between 0 and 1.

    The score is the top language's normalised likelihood, so a two-way tie scores 0.5. Ties go to the
    first language by name. Returns one row per input row. Texts that are null or have no letters get
    ``und`` and 0, as do all texts if the model has no languages.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, model.predict, "lang string, score double", _SLICE_BYTES
    )
    rows = stash_columns(docs, found=predict_udf(sanitize_text(text)))
    return restore_columns(
        rows, docs, {"lang_pred": F.col("found.lang"), "score": F.col("found.score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows that score above ``min_score`` in a ``wanted`` language (default: any in the model)."""
    predictions = identify_languages(stash_columns(docs, text=F.col(text)), model)
    is_wanted = F.col("lang_pred").isin(
        list(model.references) if wanted is None else wanted
    )
    return restore_columns(
        predictions.filter(is_wanted & (F.col("score") > min_score)), docs, {}
    )


def _normalise(texts: pa.Array) -> pa.Array:
    return split_terms(pc.utf8_lower(texts), numbers=False).joined()


def _build_reference(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate distinct short passages, interleaving the texts so that no long text dominates."""
    min_offsets = {}
    for text in _normalise(texts).cast(pa.binary()).to_pylist():
        terms = text.split()
        passages = {
            b" ".join(terms[i : i + _PASSAGE_TERMS])
            for i in range(0, len(terms), _PASSAGE_TERMS)
        }
        offset = 0
        for passage in sorted(passages, key=xxhash.xxh64_intdigest):
            min_offsets[passage] = min(offset, min_offsets.get(passage, offset))
            offset += len(passage)
    return b" ".join(
        sorted(
            min_offsets,
            key=lambda passage: (min_offsets[passage], xxhash.xxh64_intdigest(passage)),
        )
    )[:max_bytes]


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions per state with the online algorithm (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state(lengths[last] + 1, 0, {})
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                lengths[state] + 1, suffix_links[target], dict(transitions[target])
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol], state = (
                    suffix_links[last],
                    suffix_links[state],
                )
    return transitions
