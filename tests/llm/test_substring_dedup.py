"""Tests that suffix tree deduplication removes exactly the same words as brute force."""

import re
from collections import Counter
from random import Random

import pytest

from chatledger.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def brute_force_substring_dedup(texts: list, window: int) -> list[tuple[str, int, int]]:
    words_per_doc = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for words, ngrams in zip(words_per_doc, ngrams_per_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                " ".join(word for pos, word in enumerate(words) if pos not in removed),
                len(words),
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize("window", [1, 12, 35])
def test_removal_matches_brute_force(spark, window):
    rng = Random(window)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 400)
    # Two-word vocabularies produce high-frequency prefixes of every length and many chance duplicates.
    texts = [
        generate_text(rng, rng.randrange(300), rng.choice([2, 5000])) for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage}\n{generate_text(rng, 20)}"
        for _ in range(30)
    ]
    texts += [
        long_text,
        long_text,
        replace_random_words(rng, long_text, 9),
        "la " * 900,
        "la di " * 40,
        *EDGE_CASE_TEXTS,
    ]
    deduped_df = remove_repeats(documents(spark, texts), window, group_suffixes=20)
    assert collect_by_id(
        deduped_df, "kept_text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(texts, window)


def test_windows_respect_exact_length_and_document_boundaries(spark):
    texts = [
        "x a b c y",
        "a\tb\n c",
        "p q . p q",
        "k l m k l m z",
        "r s",
        "t r s t",
        "A b c",
    ]
    assert collect_by_id(
        remove_repeats(documents(spark, texts), window=3), "kept_text", "repeats"
    ) == [
        ("x y", [(1, 4)]),
        ("", [(0, 3)]),
        ("p q . p q", []),
        ("z", [(0, 6)]),
        ("r s", []),
        ("t r s t", []),
        ("A b c", []),
    ]
