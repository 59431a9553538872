"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Each text is normalised to a *template*: lowercase tokens, with typed placeholders for the slots.
Document template windows (n-grams) are hash-joined with benchmark windows, and a match counts if its
slots are consistent: names and units must map one to one, so "Ann pays Bob, and Ann" matches
"Eve pays Joe, and Eve" but not "Eve pays Joe, and Sue". Windows of plain tokens are also joined,
which detects verbatim copies regardless of case or the number of slots.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.frames import digest, restore_columns, stash_columns, sanitize_text
from chatledger.llm.tasks import sizes_to_bounds, map_batches, concat_ranges
from chatledger.llm.words import (
    Words,
    hash_strings,
    ngram_hashes,
    split_terms,
    split_unspaced,
    strings_from_bytes,
)
from chatledger.operators.joins import lookup_join
from chatledger.workspace import IntermediateTables, materialize

logger = logging.getLogger(__name__)

LITERAL, NUMBER, PRONOUN, NAME, UNIT = range(5)

# English vocabulary for each slot type. Spellings separated by "/" map to the same value.
_SLOT_TERMS = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
        thousand million billion dozen half twice thrice""",
    PRONOUN: "he she him her his hers himself herself",
    UNIT: """mm/millimeter/millimeters/millimetre/millimetres cm/centimeter/centimeters/centimetre/centimetres
        m/meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet
        yard/yards mile/miles acre/acres hectare/hectares mg/milligram/milligrams g/gram/grams
        kg/kilogram/kilograms oz/ounce/ounces lb/lbs/pound/pounds ton/tons/tonne/tonnes
        ml/milliliter/milliliters l/liter/liters/litre/litres cup/cups pint/pints gallon/gallons
        second/seconds minute/minutes h/hour/hours day/days week/weeks month/months year/years mph kph
        cent/cents dollar/dollars euro/euros yen rupee/rupees percent degree/degrees celsius fahrenheit
        kelvin watt/watts volt/volts joule/joules calorie/calories""",
}
_SPELLINGS = [
    (spelling, value, kind)
    for kind, values in _SLOT_TERMS.items()
    for value in values.split()
    for spelling in value.split("/")
]
_SLOT_HASHES, _SLOT_VALUES = (
    hash_strings(pa.array(row[column] for row in _SPELLINGS)) for column in (0, 1)
)
_SLOT_KINDS = np.array([kind for _, _, kind in _SPELLINGS])

# Windows are extended to this many literal tokens: placeholders alone would match any list of names or numbers.
_MIN_LITERALS = 3

# The Bloom filter of benchmark windows is capped at 16 MB. Overfilling it only raises the false positive rate.
_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_WINDOW = 256
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, in either verbatim or template form.

    Each token in ``terms`` has a kind and a hashed value. ``numbers`` holds its position in the verbatim text.
    """

    verbatim: bool
    terms: Words
    numbers: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    @cached_property
    def room(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return self.terms.room()

    @cached_property
    def literals_before(self) -> np.ndarray:
        """The exclusive prefix sum of literal tokens, followed by the total."""
        return sizes_to_bounds(self.kinds == LITERAL)

    def literals(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Count the literal tokens in each window."""
        return self.literals_before[starts + lengths] - self.literals_before[starts]

    def sought_windows(
        self, shortest: int, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the windows to index for these texts.

        If ``window`` tokens contain too few literals, a window starting at a literal is extended until it has
        enough. A text with too few literals overall becomes a single window of any length, unless it has none.
        """
        token_counts = self.terms.counts
        min_literals = min(_MIN_LITERALS, (window + 1) // 2)
        lengths = np.repeat(np.minimum(token_counts, window), token_counts)
        literal_indices = np.flatnonzero(self.kinds == LITERAL)
        last_literals = literal_indices[min_literals - 1 :]
        first_literals = literal_indices[: len(last_literals)]
        lengths[first_literals] = np.maximum(
            lengths[first_literals], last_literals - first_literals + 1
        )
        starts = np.flatnonzero(lengths <= self.room)
        starts = starts[self.literals(starts, lengths[starts]) >= min_literals]

        text_starts = self.terms.bounds[:-1]
        literal_counts = self.literals(text_starts, token_counts)
        use_full_text = (literal_counts > 0) & (literal_counts < min_literals)
        lengths[text_starts[use_full_text]] = token_counts[use_full_text]
        starts = np.union1d(starts, text_starts[use_full_text])
        starts = starts[lengths[starts] >= shortest]
        if not self.verbatim:
            starts = starts[self.literals(starts, lengths[starts]) < lengths[starts]]
        return starts, lengths[starts]

    def possible_windows(
        self, lengths: list[int], window: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(starts, length)`` for windows that could match ``sought_windows``. ``lengths`` must be ascending."""
        starts = np.arange(len(self.kinds))
        for length in lengths:
            starts = starts[self.room[starts] >= length]
            if length > window:
                starts = starts[self.literals(starts, length) <= _MIN_LITERALS]
            yield (
                starts
                if self.verbatim
                else starts[self.literals(starts, length) < length]
            ), length

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the windows of ``length`` tokens at ascending ``starts``. Slots are hashed by kind, not by value."""
        covered = slice(None)
        if len(starts) * length < len(self.kinds):
            sizes = np.minimum(np.diff(starts, append=len(self.kinds)), length)
            covered = concat_ranges(starts, sizes)
            starts = sizes_to_bounds(sizes)[:-1]
        kinds = self.kinds[covered]
        return ngram_hashes(
            np.where(kinds == LITERAL, self.values[covered], kinds), length
        )[starts].view(np.int64)

    def slot_patterns(self, starts: np.ndarray, length: int) -> pa.Array:
        """Encode each token as the distance to the previous occurrence of its name or unit in the window, or 0.

        Two windows have equal patterns if and only if their names and units map one to one.
        """
        positions = starts[:, None] + np.arange(length)
        is_name_or_unit = self.kinds[positions] >= NAME
        values = self.values[positions] * is_name_or_unit
        order = np.argsort(values, axis=1, kind="stable")
        is_repeat = np.diff(np.take_along_axis(values, order, axis=1)) == 0
        patterns = np.zeros(positions.shape, np.min_scalar_type(length))
        np.put_along_axis(patterns, order[:, 1:], np.diff(order) * is_repeat, axis=1)
        patterns *= is_name_or_unit
        offsets = np.arange(len(starts) + 1) * length * patterns.itemsize
        return strings_from_bytes(patterns.ravel(), offsets, pa.binary())


def tokenize_variants(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Tokenize texts into their verbatim and template forms.

    Capitalised tokens are names. Numbers are listed in ``_SLOT_TERMS`` or start with a digit. Consecutive names
    or numbers separated by a single space or hyphen are merged into one slot, which takes the last token's value.
    """
    tokens = split_unspaced(split_terms(texts))
    strings = tokens.strings()
    token_hashes = hash_strings(pc.utf8_lower(strings))
    kinds = pc.utf8_is_title(strings).to_numpy(zero_copy_only=False) * np.uint8(NAME)
    kinds[tokens.data[tokens.starts] - np.uint8(ord("0")) < 10] = NUMBER
    vocab_matches = pc.index_in(token_hashes, pa.array(_SLOT_HASHES))
    token_idx = pc.indices_nonzero(vocab_matches.is_valid()).to_numpy()
    vocab_idx = vocab_matches.drop_null().to_numpy()
    values = token_hashes.copy()
    kinds[token_idx], values[token_idx] = (
        _SLOT_KINDS[vocab_idx],
        _SLOT_VALUES[vocab_idx],
    )

    merge_with_next = np.isin(kinds, [NUMBER, NAME]) & np.isin(
        tokens.data[tokens.ends], list(b" -")
    )
    merge_with_next &= (kinds == np.roll(kinds, -1)) & (
        tokens.ends + 1 == np.roll(tokens.starts, -1)
    )
    first = np.flatnonzero(~np.roll(merge_with_next, 1))
    last = np.flatnonzero(~merge_with_next)
    merged_tokens = Words(
        tokens.data,
        tokens.starts[first],
        tokens.ends[last],
        np.searchsorted(first, tokens.bounds),
    )
    positions = concat_ranges(np.zeros_like(tokens.counts), tokens.counts)
    return (
        TokenizedTexts(
            True, tokens, positions, np.full_like(kinds, LITERAL), token_hashes
        ),
        TokenizedTexts(
            False, merged_tokens, positions[first], kinds[last], values[last]
        ),
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shortest: int = 8,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Flag documents that share ``window`` consecutive tokens with a benchmark item, verbatim or as a template.

    Shorter items must match in full. Items with fewer than ``shortest`` tokens are too short to indicate
    contamination and are ignored. Adds or replaces these columns:

    - ``contaminated``: whether the document has a verbatim or reparameterised match.
    - ``item_ids``: the minimum item id of each matched window.
    - ``n_verbatim``: the number of windows that match verbatim.
    - ``n_reparameterised``: the number of windows that match only as templates.
    - ``n_inconsistent``: the number of template matches with inconsistent slots, which are not contamination.

    A template window is extended until it has three literal tokens or spans the whole item. In scripts without
    spaces, such as Chinese, each character is a token. The number of ignored items is logged as a warning.

    Returns one row per input row and does not use document ids. Null and empty texts are never flagged, and
    an empty benchmark flags nothing. An item with a null id flags documents but is omitted from ``item_ids``.
    """
    if not 0 < shortest <= window < 256:
        raise ValueError(
            "Windows take 1 to 255 terms, and the shortest may not exceed the others."
        )
    prepared = stash_columns(
        docs, text=sanitize_text(text), digest=digest(sanitize_text(text))
    )
    items = benchmark.select(
        F.col(item_id).cast("long"), sanitize_text(item_text)
    ).toDF("item", "text")
    with IntermediateTables(docs.sparkSession) as tables:
        schema = "item long, length int, hash long, slots binary"
        windows = map_batches(
            items, partial(_hash_benchmark_windows, shortest, window), schema
        )
        windows = windows.groupBy("hash", "length", F.col("slots").alias("wanted"))
        windows, metrics = tables.store_with(
            windows.agg(
                F.min("item").alias("item"),
                F.count_if(F.isnull("hash")).alias("ignored"),
            ),
            count=F.count("hash"),
            lengths=F.collect_set("length"),
            ignored=F.sum("ignored"),
        )
        if metrics["ignored"]:
            logger.warning(
                "Ignored %d benchmark items of fewer than %d terms.",
                metrics["ignored"],
                shortest,
            )
        windows = windows.filter("ignored = 0").drop("ignored")
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(windows, metrics["count"])
        )
        lengths = sorted(metrics["lengths"])
        candidates = map_batches(
            prepared.select("digest", "text"),
            lambda batch: _find_candidate_windows(
                lengths, window, bloom_filter.value, batch
            ),
            "digest binary, start int, verbatim boolean, hash long, slots binary",
        )
        match_summary = materialize(
            _aggregate_matches(lookup_join(candidates, windows, ["hash"], "inner"))
        )
    counts = {
        name: F.coalesce(name, F.lit(0))
        for name in ("n_verbatim", "n_reparameterised", "n_inconsistent")
    }
    result_columns = {
        "contaminated": counts["n_verbatim"] + counts["n_reparameterised"] > 0,
        "item_ids": F.coalesce("item_ids", F.array().cast("array<long>")),
    }
    return restore_columns(
        lookup_join(prepared, match_summary, ["digest"]), docs, result_columns | counts
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, preserving the input schema."""
    flagged = flag_contamination(
        stash_columns(docs, text=F.col(text)), benchmark, **options
    )
    return restore_columns(flagged.filter("NOT contaminated"), docs, {})


def _hash_benchmark_windows(shortest: int, window: int, batch: pa.RecordBatch):
    """Yield the hashed benchmark windows, plus a row with a null hash for each item that is too short."""
    verbatim, template = tokenize_variants(batch["text"])
    ignored_ids = batch["item"].filter(verbatim.terms.counts < shortest)
    yield {"item": ignored_ids} | dict.fromkeys(
        ["length", "hash", "slots"], [None] * len(ignored_ids)
    )
    for variant in (verbatim, template):
        row_indices = variant.terms.owners()
        all_starts, lengths = variant.sought_windows(shortest, window)
        for length in np.unique(lengths).tolist():
            starts = all_starts[lengths == length]
            yield {
                "item": batch["item"].take(row_indices[starts]),
                "length": np.full(len(starts), length),
                "hash": variant.hashes(starts, length),
                "slots": variant.slot_patterns(starts, length),
            }


def _find_candidate_windows(
    lengths: list[int], window: int, bloom_filter: np.ndarray, batch: pa.RecordBatch
):
    mask = len(bloom_filter) * 8 - 1
    for variant in tokenize_variants(batch["text"]):
        for starts, length in variant.possible_windows(lengths, window):
            hashes = variant.hashes(starts, length)
            for shift in _PROBE_SHIFTS:
                bit_indices = hashes >> shift & mask
                hits = np.flatnonzero(
                    bloom_filter[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)
                    & 1
                )
                starts, hashes = starts[hits], hashes[hits]
            row_indices, _ = variant.terms.locate(starts)
            yield {
                "digest": batch["digest"].take(row_indices),
                "start": variant.numbers[starts],
                "verbatim": np.full(len(row_indices), variant.verbatim),
                "hash": hashes,
                "slots": variant.slot_patterns(starts, length),
            }


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter of the window hashes as a byte array, used to drop clean text before the join."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * max(num_windows, 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = F.array(
        *[
            F.shiftright("hash", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    nonzero_words = (
        windows.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    is_valid = F.col("verbatim") | (F.col("slots") == F.col("wanted"))
    per_window = matches.groupBy("digest", "start").agg(
        F.bool_or("verbatim").alias("verbatim"),
        F.bool_or(is_valid).alias("counts"),
        F.coalesce(
            *[
                F.min(F.when(cond, F.col("item")))
                for cond in (F.col("verbatim"), is_valid)
            ]
        ).alias("item"),
    )
    return per_window.groupBy("digest").agg(
        F.array_sort(F.collect_set("item")).alias("item_ids"),
        F.count_if("verbatim").alias("n_verbatim"),
        F.count_if(F.col("counts") & ~F.col("verbatim")).alias("n_reparameterised"),
        F.count_if(~F.col("counts")).alias("n_inconsistent"),
    )
