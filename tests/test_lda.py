"""Tests for the LDA topic model: update rule, block partitioning and shuffle volume."""

import numpy as np

from chatledger.models import lda
from chatledger.models.topics import infer_stream_topics
from tests.builders import create_df, collect_sorted_tuples
from tests.traffic import generate_random_texts, measure_shuffle_bytes

TERM_COUNTS = np.random.default_rng(0).integers(0, 4, (9, 20))


def fit(spark, counts: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        (f"d{document}", word, int(count))
        for (document, word), count in np.ndenumerate(counts)
        if count
    ]
    entries = create_df(spark, "document string, word int, count bigint", rows)
    word_topic_counts, topic_mixtures = lda.fit_topics(
        entries, len(rows), topics=3, words=counts.shape[1], passes=passes, seed=1
    )
    return word_topic_counts, np.array(
        [weights for _, weights in sorted(topic_mixtures.collect())]
    )


def test_passes_match_reference_update_rule(spark):
    # Documents are initialized independently, so fitting one alone recovers its initial topic assignments.
    initial_counts = [
        fit(spark, TERM_COUNTS[:3] * doc_mask[:, None], passes=0)[0]
        for doc_mask in np.eye(3, dtype=int)
    ]
    expected_counts = np.array(initial_counts)
    for _ in range(2):
        word_topic = expected_counts.sum(axis=0) + 0.01
        doc_topic = expected_counts.sum(axis=1, keepdims=True) + 0.1
        expected_counts = doc_topic * word_topic / word_topic.sum(axis=0)
        expected_counts *= TERM_COUNTS[:3, :, None] / expected_counts.sum(
            axis=2, keepdims=True
        )

    np.testing.assert_allclose(
        fit(spark, TERM_COUNTS[:3], passes=2)[0], expected_counts.sum(axis=0)
    )


def test_model_is_independent_of_block_size(spark, monkeypatch):
    single_block_result = fit(spark, TERM_COUNTS, passes=3)
    monkeypatch.setattr(lda, "_SMALL_BLOCK", 10)
    monkeypatch.setattr(lda, "_LARGE_BLOCK", 20)

    for actual, expected in zip(fit(spark, TERM_COUNTS, passes=3), single_block_result):
        np.testing.assert_allclose(actual, expected)
    np.testing.assert_allclose(
        single_block_result[0].sum(axis=1), TERM_COUNTS.sum(axis=0)
    )


def test_passes_do_not_reshuffle_corpus(spark):
    rows = [(f"v{i}", text) for i, text in enumerate(generate_random_texts(100, 600))]
    chats = create_df(spark, "videoId string, body string", rows)

    topic_weights, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_tuples(infer_stream_topics(chats, passes=6))
    )

    assert len(topic_weights) == 100 * 12
    assert shuffle_bytes < 10 * 100 * 600
