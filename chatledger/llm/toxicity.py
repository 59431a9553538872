"""Toxicity scoring with logistic regression, trained with FTRL-proximal (McMahan et al., 2013).

The features are hashed lowercase words, word stems, bigrams and skip-grams. Each task trains online
on one shard of the examples with per-coordinate learning rates, and Spark averages the resulting
weights. L1 regularisation keeps the weights sparse, so the model is cheap to broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.frames import restore_columns, stash_columns, sanitize_text
from chatledger.llm.sampling import hash_sample
from chatledger.llm.tasks import run_bounds, ship_library, make_text_udf, slice_texts
from chatledger.llm.words import Words, combine_hashes, split_terms
from chatledger.workspace import IntermediateTables

# Size of the hashed feature space, which bounds the model size. The last index is the intercept.
NUM_FEATURES = 1 << 22
_INTERCEPT_INDEX = NUM_FEATURES - 1
# Distances between the words of a pair: 1 gives bigrams, and larger gaps give skip-grams.
_SKIP_GRAM_GAPS = (1, 2, 3)
# Word prefixes of these lengths serve as stems, so inflections and compounds share features.
_STEM_LENGTHS = (4, 6)
# Word pairs are numerous and mostly noise, so they are down-weighted relative to single words.
_PAIR_VALUE = 0.3
# A feature saturates at one occurrence per this many terms, so an isolated word in a long text has little effect.
_FULL_DENSITY = 60

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 10

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the objective. They are exactly 0 where ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(
        self, examples: list[Example], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on the examples and return each coordinate's ``z`` and root sum of squared gradients."""
        z = np.zeros(NUM_FEATURES, np.float32)
        sqrt_n = np.zeros(NUM_FEATURES, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                active, values = examples[example_idx]
                active = active.astype(np.intp)
                values = values.astype(np.float32)
                active_z = z[active]
                active_sqrt_n = sqrt_n[active]
                weights = self.weights(active_z, active_sqrt_n)
                gradient = (
                    float(_sigmoid(weights @ values) - labels[example_idx]) * values
                )
                sqrt_n[active] = new_sqrt_n = np.sqrt(
                    active_sqrt_n * active_sqrt_n + gradient * gradient
                )
                z[active] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
        return z, sqrt_n


@dataclass
class ToxicityModel:
    """Sparse logistic regression model: ``features`` holds the indices of the non-zero ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(NUM_FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        text_idx, feature, value = _extract_features(texts, self._table)
        return pa.array(
            _sigmoid(np.bincount(text_idx, self._table[feature] * value, len(texts)))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id: str = "doc_id",
    text: str = "text",
    learner: Ftrl = Ftrl(),
    max_examples: int = 50_000,
    shard_bytes: int = 48 << 20,
    false_negative_cost: float = 4.0,
) -> ToxicityModel:
    """Train on the full texts of the ``max_examples`` labelled ids with the smallest hashes.

    Each task trains on about ``shard_bytes`` of text. The odds of label 1 are multiplied by ``false_negative_cost``,
    so 0.5 is the optimal threshold when one false negative costs that many false positives.

    Rows with a null id or label are ignored, an id with several labels takes the highest, and identical
    examples are deduplicated. With no examples, the model scores every text 0.5.
    """
    ship_library(docs.sparkSession)
    valid_labels = (
        labels.select(id, (F.col(label).cast("double") > 0).cast("int"))
        .toDF("id", "label")
        .dropna()
    )
    sample = hash_sample(
        valid_labels.groupBy("id").agg(F.max("label").alias("label")), max_examples
    )
    texts = docs.select(id, sanitize_text(text)).toDF("id", "text")

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = [
            example
            for texts in shard["text"].chunks
            for example in _iter_examples(texts)
        ]
        order = np.argsort(shard["lot"].to_numpy())
        weights = learner.weights(
            *learner.learn(
                [examples[i] for i in order], shard["label"].to_numpy()[order]
            )
        )
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    with IntermediateTables(docs.sparkSession) as intermediates:
        labelled = (
            texts.join(F.broadcast(intermediates.store(sample)), "id")
            .select("text", "label")
            .distinct()
        )
        examples, stats = intermediates.store_with(
            labelled, bytes=F.sum(F.octet_length("text"))
        )
        num_shards = max(math.ceil((stats["bytes"] or 0) / shard_bytes), 1)
        model = (
            examples.withColumn("lot", F.xxhash64("text", "label"))
            .withColumn("shard", F.pmod("lot", F.lit(num_shards)).cast("int"))
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, "feature long, weight float")
            .groupBy("feature")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
        )
    features = model["feature"].to_numpy()
    weights = model["weight"].to_numpy()
    return ToxicityModel(
        features,
        weights + math.log(false_negative_cost) * (features == _INTERCEPT_INDEX),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, between 0 and 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on the text, which is not truncated. Every input row gives one output row, and
    a null or empty text is scored from the intercept alone.
    """
    scored = stash_columns(
        docs,
        score=make_text_udf(docs.sparkSession, model.score, "double")(
            sanitize_text(text)
        ),
    )
    return restore_columns(
        scored,
        docs,
        {"score": F.col("score"), "predicted": (F.col("score") >= 0.5).cast("int")},
    )


def _extract_features(
    texts: pa.Array, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted sparse (text index, feature index, value) arrays, skipping features where ``mask`` is 0."""
    terms = split_terms(pc.utf8_lower(texts))
    term_to_text = terms.owners()
    flat_indices = [np.arange(len(texts)) * NUM_FEATURES + _INTERCEPT_INDEX]
    for positions, hashes, is_pair in _hash_grams(terms):
        # Words use even indices and pairs use odd ones, so the far more numerous pairs never collide with words.
        feature = (hashes & NUM_FEATURES - 2).view(np.int64) + is_pair
        selected = slice(None) if mask is None else np.flatnonzero(mask[feature] != 0)
        flat_indices.append(
            term_to_text[positions[selected]] * NUM_FEATURES + feature[selected]
        )
    entries, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_idx, feature = np.divmod(entries, NUM_FEATURES)
    density = np.minimum(
        counts * _FULL_DENSITY / np.maximum(terms.counts[text_idx], 1), 1
    )
    return (
        text_idx,
        feature,
        np.where(
            feature == _INTERCEPT_INDEX,
            1,
            density * np.where(feature & 1, _PAIR_VALUE, 1),
        ),
    )


def _hash_grams(terms: Words) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield (starting term indices, hashes, is_pair) for each feature type."""
    hashes, remaining = terms.hashes(), terms.room()
    for gap in (0, *_SKIP_GRAM_GAPS):
        positions = np.flatnonzero(remaining > gap)
        yield positions, combine_hashes(
            hashes[positions] + np.uint64(gap), hashes[positions + gap]
        ), gap > 0
    for positions, stem_hashes in terms.stems(_STEM_LENGTHS):
        yield positions, stem_hashes, False


def _iter_examples(texts: pa.Array) -> Iterator[Example]:
    for batch_slice in slice_texts(texts):
        text_idx, feature, value = _extract_features(texts[batch_slice])
        feature, value = feature.astype(np.int32), value.astype(np.float16)
        yield from (
            (feature[start:end], value[start:end])
            for start, end in pairwise(run_bounds(text_idx))
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
