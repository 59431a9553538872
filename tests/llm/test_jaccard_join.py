"""Tests that the chosen-path join finds the same links and connected components as brute force."""

from random import Random

import pytest

from chatledger.llm import jaccard_join
from chatledger.llm.chosen_path import ChosenPathJoin
from chatledger.llm.jaccard_join import drop_near_duplicates, link_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    compute_degrees_and_components,
    generate_text,
)


def brute_force_jaccard_join(texts: list) -> list[tuple[int, int]]:
    words_per_doc = [(text or "").lower().encode().split() for text in texts]
    ngram_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in words_per_doc
    ]
    adjacency = [
        [
            a is not b and bool(a) and 5 * len(a & b) >= 4 * len(a | b)
            for b in ngram_sets
        ]
        for a in ngram_sets
    ]
    return compute_degrees_and_components(adjacency)


@pytest.mark.parametrize(
    "paths, block_rows",
    [(ChosenPathJoin(), 512), (ChosenPathJoin(brute_rows=8, task_rows=70), 16)],
    ids=["production", "every bucket and tile split"],
)
def test_links_and_components_match_brute_force(spark, paths, block_rows):
    rng = Random(4)
    base_text = generate_text(rng, 200)
    chain = [generate_text(rng, 150)]
    shared_prefix = generate_text(rng, 50)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = (
        [replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(120)]
        + chain
        + chain[:3]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [f"{shared_prefix} {generate_text(rng, 50)}" for _ in range(60)] + [
        "Two words",
        "two\nWORDS",
    ]
    rng.shuffle(texts)
    linked_df = link_documents(documents(spark, texts), paths, block_rows=block_rows)
    expected = brute_force_jaccard_join(texts)
    assert collect_by_id(linked_df, "n_links", "class_id") == expected
    deduped_df = drop_near_duplicates(
        documents(spark, texts), paths, block_rows=block_rows
    )
    non_blank_ids = {
        doc_id for doc_id, text in enumerate(texts) if (text or "").encode().split()
    }
    assert (
        set(collect_by_id(deduped_df, "doc_id")) & non_blank_ids
        == {root for _, root in expected} & non_blank_ids
    )


def test_compares_only_outliers_in_dense_cluster(spark, monkeypatch):
    rng = Random(10)
    original_tiles = jaccard_join._tiles
    tile_row_counts = []
    base_text = generate_text(rng, 200)
    texts = [
        replace_random_words(rng, base_text, n_edits)
        for n_edits in [1] * 300 + [2] * 100 + [3, 3, 4]
    ]
    texts += texts[:5]

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    linked_df = link_documents(documents(spark, texts), block_rows=8)
    assert collect_by_id(linked_df, "n_links", "class_id") == brute_force_jaccard_join(
        texts
    )
    # The three outliers are compared with all 51 blocks; other texts are compared only with the outliers.
    assert sum(tile_row_counts) == 3 * 51 + 400


def test_high_recall_at_threshold_and_no_links_just_below(spark):
    rng, texts = Random(5), []
    for prefix_length in [84] * 500 + [83] * 100:
        # A 104-word text has 100 n-grams, 80 of which are in its 84-word prefix.
        words = generate_text(rng, 104, 10**9).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    link_counts = collect_by_id(link_documents(documents(spark, texts)), "n_links")
    assert sum(link_counts[:1000]) >= 994 and not any(link_counts[1000:])


def test_longer_paths_and_higher_recall_require_more_runs():
    assert (
        ChosenPathJoin().runs_needed(1)
        < ChosenPathJoin().runs_needed(9)
        < ChosenPathJoin(recall=0.9999).runs_needed(9)
    )
    assert ChosenPathJoin(threshold=1).runs_needed(9) == 1


def test_keeps_exactly_one_row_per_component(spark):
    text = generate_text(Random(6), 100)
    other_text = generate_text(Random(7), 100)
    ids = [4, 4, 4, 9, None, None, None, 5, 6]
    texts = [text, text, text + " more", text, text, other_text, other_text, "", ""]
    assert collect_by_id(
        drop_near_duplicates(documents(spark, texts, ids)), "doc_id"
    ) == [4, 5, None]
