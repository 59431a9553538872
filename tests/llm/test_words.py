"""Tests that the vectorised word splitter matches a pure-Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chatledger.llm.links import find_component_roots
from chatledger.llm.tasks import slice_by_budget
from chatledger.llm.words import hash_strings, ngram_hashes, split_terms, split_words

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x00é 語", max_size=90) | st.text("ab", max_size=150),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_and_hashing_match_reference(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    words = split_words(pa.array(["sliced off", *texts])[1:])
    assert words.strings().to_pylist() == flat_words
    assert words.joined().to_pylist() == [" ".join(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert hashes == hash_strings(pa.array(flat_words, pa.string())).tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@given(TEXTS, st.integers(1, 6))
@settings(deadline=None)
def test_stem_length_is_measured_in_characters(texts, length):
    words = split_words(pa.array(texts))
    expected_stems = {
        pos: word[:length]
        for pos, word in enumerate(words.strings().to_pylist())
        if len(word) >= length
    }
    [(positions, stem_hashes)] = words.stems([length])
    assert positions.tolist() == list(expected_stems)
    assert (
        stem_hashes.tolist()
        == hash_strings(pa.array(expected_stems.values(), pa.string())).tolist()
    )


@given(st.lists(st.sampled_from("ab"), min_size=40, max_size=200), st.integers(1, 35))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    hashes = ngram_hashes(hash_strings(pa.array(words)), length)[: len(ngrams)].tolist()
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_split_terms_drops_punctuation_and_symbols_but_preserves_numbers():
    texts = pa.array(["“Zoë” paid €1,250.50—for 3 pears🙂, «ok». 4."])
    assert split_terms(texts).joined().to_pylist() == [
        "Zoë paid 1,250.50 for 3 pears ok 4"
    ]
    assert split_terms(texts, numbers=False).joined().to_pylist() == [
        "Zoë paid for pears ok"
    ]


def test_slices_cover_all_items_within_budget():
    sizes = np.array([3, 3, 3, 50, 1, 1, 9, 0])
    slices = list(slice_by_budget(sizes, 10))
    assert (
        np.concatenate([sizes[batch_slice] for batch_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[batch_slice][1:].sum() <= 10 for batch_slice in slices)


def test_component_roots_handle_transitive_links_and_duplicate_nodes():
    nodes = np.array([50, 40, 30, 20, 10, 30])
    assert find_component_roots(
        nodes, np.array([0, 1, 5]), np.array([1, 2, 4])
    ).tolist() == [10, 10, 10, 20, 10, 10]
