"""Tests that the toxicity model follows the FTRL-proximal update rule, stays sparse and generalises."""

import math
from random import Random

import numpy as np
import pytest

from chatledger.llm.toxicity import Ftrl, train_toxicity_model, score_toxicity
from tests.llm.corpus import collect_by_id, documents, generate_text


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_two_ftrl_updates_match_hand_computed_values():
    learner = Ftrl(alpha=1, beta=1, l1=0.2, epochs=2)
    z, sqrt_n = learner.learn([(np.array([7]), np.array([1.0]))], np.array([1]))
    # The first gradient is -1/2, which gives the weight (0.5 - 0.2) / (1 + 0.5).
    second_gradient = 1 / (1 + math.exp(-0.2)) - 1
    assert sqrt_n[7] == pytest.approx(math.hypot(0.5, second_gradient))
    assert z[7] == pytest.approx(
        -0.5 + second_gradient - (math.hypot(0.5, second_gradient) - 0.5) * 0.2
    )
    assert learner.weights(np.array([-0.2, 0.1]), np.ones(2)).tolist() == [0, 0]


def test_learns_sparse_word_and_skip_gram_weights_across_shards(spark):
    # Synthetic test data: harmless placeholders for toxic text. The last two differ only in word order.
    templates = [
        ("{}", 0),
        ("{} GRUMBLE!", 1),
        ("you {} goose", 1),
        ("goose {} you", 0),
    ]
    rng = Random(8)
    samples = rng.choices(templates, k=1500)
    texts = [
        f"{generate_text(rng, 15)} {template.format(generate_text(rng, 1))} {generate_text(rng, 15)}"
        for template, _ in samples
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(samples)]
    docs_df = documents(spark, texts)
    model = train_toxicity_model(
        docs_df,
        create_labels_df(spark, [*labels[:1200], (1300, None), (None, 1)]),
        shard_bytes=80_000,
    )
    assert collect_by_id(score_toxicity(docs_df, model), "predicted")[1200:] == [
        label for _, label in labels[1200:]
    ]
    assert len(model.weights) < 300


def test_stem_features_generalise_to_unseen_word_forms(spark):
    # Synthetic test data: a harmless placeholder for a toxic word, with a unique suffix in each document.
    rng = Random(9)
    labels = [(doc_id, int(rng.random() < 0.3)) for doc_id in range(400)]
    texts = [
        f"{generate_text(rng, 20)} {['ворота', 'ворчун'][label]}{doc_id} {generate_text(rng, 20)}"
        for doc_id, label in labels
    ]
    docs_df = documents(spark, texts)
    model = train_toxicity_model(docs_df, create_labels_df(spark, labels[:300]))
    assert collect_by_id(score_toxicity(docs_df, model), "predicted")[300:] == [
        label for _, label in labels[300:]
    ]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["anything", "", None])
    model = train_toxicity_model(docs_df, create_labels_df(spark, []))
    assert (
        collect_by_id(score_toxicity(docs_df, model), "score", "predicted")
        == [(0.5, 1)] * 3
    )
