"""Vectorised tokenisation and hashing of text batches, without creating a Python object per word."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chatledger.llm.tasks import sizes_to_bounds, slice_texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_MAX_CACHE_BYTES = 1 << 25

_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Leading UTF-8 bytes and width of Latin-1 signs, general punctuation and symbols, CJK punctuation, emoji.
_SYMBOL_PREFIXES = [(b"\xc2", 2), (b"\xe2", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4)]

# Inclusive code point ranges of scripts that are written without spaces.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x1AAF),  # Tai scripts, Buginese
    (0x1B00, 0x1B7F),  # Balinese
    (0x3040, 0x312F),  # Kana, Bopomofo
    (0x31A0, 0xA4CF),  # Kana and Bopomofo extensions, Han, Yi
    (0xA980, 0xA9FF),  # Javanese, Myanmar Extended-B
    (0xAA60, 0xAADF),  # Myanmar Extended-A, Tai Viet
    (0xF900, 0xFAFF),  # Compatibility Han
    (0xFF66, 0xFF9F),  # Half-width kana
    (0x1AFF0, 0x1B16F),  # Rare kana
    (0x20000, 0x3FFFF),  # Rare Han
]
# Full-width and vertical forms, which include the punctuation of those scripts.
_FULLWIDTH_RANGES = [(0xFE10, 0xFE6F), (0xFF01, 0xFFEE)]
_SPACED, _CHARACTER, _MARK, _PUNCTUATION = range(4)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map batch-level word indices to text indices and word positions within those texts."""
        text_idx = np.searchsorted(self.bounds, indices, side="right") - 1
        return text_idx, indices - self.bounds[text_idx]

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_ranges(self.data, self.starts, self.ends - self.starts)

    def stems(self, lengths: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the indices and prefix hashes of the words with at least that many characters."""
        is_char_start = self.data & 0xC0 != 0x80
        char_offsets = np.flatnonzero(is_char_start)
        char_indices = sizes_to_bounds(is_char_start)
        char_indices, char_ends = char_indices[self.starts], char_indices[self.ends]
        for length in lengths:
            selected = np.flatnonzero(char_ends - char_indices >= length)
            starts = self.starts[selected]
            yield selected, _hash_ranges(
                self.data,
                starts,
                char_offsets[char_indices[selected] + length] - starts,
            )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return strings_from_bytes(
            self._bytes(self.starts, self.ends),
            sizes_to_bounds(self.ends - self.starts),
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by ``mask``."""
        selected = np.arange(len(self.starts)) if mask is None else np.flatnonzero(mask)
        bounds = np.searchsorted(selected, self.bounds)
        needs_space = np.ones(len(selected), bool)
        needs_space[bounds[bounds > 0] - 1] = False
        starts = self.starts[selected]
        ends = self.ends[selected] + needs_space
        data = self._bytes(starts, ends)
        offsets = sizes_to_bounds(ends - starts)
        data[offsets[1:][needs_space] - 1] = ord(" ")
        return strings_from_bytes(data, offsets[bounds])

    def _bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        widths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0)
        mask = np.repeat(np.tile([False, True], len(starts)), widths)
        return self.data[: len(mask)][mask]


class WordCache:
    """Applies an expensive function once per distinct word, caching up to 32 MB of results without eviction."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        return_type: pa.DataType,
        budget: int,
    ):
        self._compute, self._budget = compute, budget
        self._words = pa.array([], pa.string())
        self._answers = pa.array([], return_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        result_indices = np.full(len(encoded.dictionary), -1)
        matches = pc.index_in(self._words, encoded.dictionary)
        result_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._words) + np.arange(len(uncached))
        computed = [
            self._compute(uncached[batch_slice])
            for batch_slice in slice_texts(uncached, self._budget)
        ]
        results = pa.concat_arrays([self._answers, *computed])
        if self._words.nbytes + uncached.nbytes + results.nbytes < _MAX_CACHE_BYTES:
            self._words, self._answers = (
                pa.concat_arrays([self._words, uncached]),
                results,
            )
        return results.take(result_indices).take(encoded.indices)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = _terminated_bytes(texts)
    return _mask_to_words(
        data, offsets, (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    )


def split_terms(texts: pa.Array, numbers: bool = True) -> Words:
    """Split texts into runs of letters. With ``numbers``, include digits and any period or comma between two digits."""
    data, offsets = _terminated_bytes(texts)
    in_term = _IS_TERM_BYTE.take(data)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    for prefix, width in _SYMBOL_PREFIXES:
        matches = lead_offsets
        for i, byte in enumerate(prefix):
            matches = matches[data[matches + i] == byte]
        in_term[matches[:, None] + np.arange(width)] = False
    is_digit = data - np.uint8(ord("0")) < 10
    if not numbers:
        return _mask_to_words(data, offsets, in_term & ~is_digit)
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    in_term[between_digits[np.isin(data[between_digits], list(b".,"))]] = True
    return _mask_to_words(data, offsets, in_term)


def split_unspaced(terms: Words) -> Words:
    """Split terms so that each character of an unspaced script, with its combining marks, is a separate term.

    The resulting terms can be contiguous, so read them with ``strings``: ``joined`` needs a byte between two words.
    """
    data = terms.data
    leads = np.flatnonzero(data >= 0xE0)
    leads = leads[
        np.searchsorted(terms.starts, leads, "right")
        > np.searchsorted(terms.ends, leads, "right")
    ]
    if not len(leads):
        return terms
    b0, b1, b2, b3 = (data[leads + i].astype(np.int32) for i in range(4))
    codes = (b0 & 0x0F) << 12 | (b1 & 0x3F) << 6 | b2 & 0x3F
    is_4byte = b0 >= 0xF0
    classes = _code_point_classes()[np.where(is_4byte, codes << 6 | b3 & 0x3F, codes)]
    char_ends = leads + 3 + is_4byte

    is_unspaced = classes != _SPACED
    is_boundary = np.zeros(len(data), bool)
    is_boundary[leads[is_unspaced]] = is_boundary[char_ends[is_unspaced]] = True
    is_boundary[leads[classes == _MARK]] = False
    is_boundary[char_ends[classes == _PUNCTUATION]] = True
    is_start, is_end = is_boundary, is_boundary.copy()
    is_start[terms.ends] = is_end[terms.starts] = False
    is_start[terms.starts] = is_end[terms.ends] = True
    is_start[leads[classes == _PUNCTUATION]] = is_end[
        char_ends[classes == _PUNCTUATION]
    ] = False
    starts = np.flatnonzero(is_start)
    offsets = np.append(terms.starts, len(data))[terms.bounds]
    return Words(data, starts, np.flatnonzero(is_end), np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string with the same function as ``Words.hashes``."""
    data, offsets = text_bytes(strings)
    return _hash_ranges(data, offsets[:-1], np.diff(offsets))


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values with the SplitMix64 finaliser."""
    mixed = left * _HASH_MULTIPLIER + right
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def doubling_lengths(length: int) -> list[int]:
    """Return increasing lengths from 1 to ``length``, each at most twice the previous one."""
    return [1] if length == 1 else [*doubling_lengths((length + 1) // 2), length]


def prefix_hashes(hashes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each n in ``doubling_lengths``, yield the hashes of the n-grams starting at each word.

    Values are invalid where fewer than n words remain in the text (see ``Words.room``).
    """
    current_length = 1
    for next_length in doubling_lengths(length):
        if next_length > current_length:
            hashes = combine_hashes(
                hashes, np.roll(hashes, current_length - next_length)
            )
            current_length = next_length
        yield hashes


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word; the last result of ``prefix_hashes``."""
    *_, longest = prefix_hashes(hashes, length)
    return longest


@cache
def _code_point_classes() -> np.ndarray:
    """Build the lookup table from code point to character class used by ``split_unspaced``."""
    classes = np.full(0x110000, _SPACED, np.uint8)
    class_by_category = {"M": _MARK, "P": _PUNCTUATION, "S": _PUNCTUATION}
    for ranges, default_class in (
        (_FULLWIDTH_RANGES, _SPACED),
        (_UNSPACED_SCRIPT_RANGES, _CHARACTER),
    ):
        for first, last in ranges:
            categories = map(unicodedata.category, map(chr, range(first, last + 1)))
            classes[first : last + 1] = [
                class_by_category.get(category[0], default_class)
                for category in categories
            ]
    return classes


def _terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return text_bytes(pc.binary_join_element_wise(texts, empty, newline))


def _mask_to_words(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Words:
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = combine_hashes(
        sizes.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], chunk)
        pending = pending[sizes[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + sizes[i]])
    return hashes
