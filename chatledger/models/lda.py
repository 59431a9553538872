"""Latent Dirichlet allocation by expectation maximisation (Asuncion et al., 2009).

Documents and their topic mixtures stay in cached blocks on the executors. Each pass broadcasts the topics
and sums the blocks' expected counts, so only word-topic matrices are sent over the network.
Task functions are nested so that they are serialised by value and executors don't need this library installed.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.workspace import IntermediateTables, materialize

# The priors are weak because the topic prior applies to every word in the vocabulary, used or not.
DOCUMENT_PRIOR, TOPIC_PRIOR = 1.1, 1.01
# Entries per block: the number that justifies a separate task, and the approximate maximum per task.
_SMALL_BLOCK, _LARGE_BLOCK = 200_000, 4_000_000
# Each entry is packed into one integer, with its count in this many low bits.
_COUNT_BITS = 8
# Convergence tolerance: the mean absolute change in a document's topic counts per iteration.
_SETTLED = 1e-3


def fit_topics(
    entries: DataFrame, size: int, topics: int, words: int, passes: int, seed: int
) -> tuple[np.ndarray, DataFrame]:
    """Fit LDA and return the expected word-topic counts and each ``document`` with its topic ``weights``.

    ``entries`` has about ``size`` rows, each a ``document``, a ``word`` id below ``words`` and a ``count`` below 256.
    A row with a null word only registers its document. Every pass trains on all entries.
    """
    spark = entries.sparkSession
    with IntermediateTables(spark) as intermediates:

        def run_m_step(blocks: RDD) -> tuple[np.ndarray, Broadcast]:
            intermediates.callback(
                blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist
            )
            counts = _sum_expected_counts(blocks, words)
            smoothed = counts + (TOPIC_PRIOR - 1)
            word_probs = spark.sparkContext.broadcast(smoothed / smoothed.sum(axis=0))
            intermediates.callback(word_probs.destroy)
            return counts, word_probs

        blocks = _init_random_topics(_pack_documents(entries, size, seed), topics)
        counts, word_probs = run_m_step(blocks)
        for _ in range(passes):
            stale_resources, blocks = (blocks, word_probs), _reassign_topics(
                blocks, word_probs
            )
            counts, word_probs = run_m_step(blocks)
            for resource in stale_resources:
                resource.unpersist()
        mixtures = spark.createDataFrame(
            _infer_topic_weights(blocks, word_probs),
            "document string, weights array<double>",
        )
        return counts, materialize(mixtures)


def _pack_documents(entries: DataFrame, size: int, seed: int) -> DataFrame:
    """Return each document with its packed entries and its own random seed, using one partition per block."""
    cores = entries.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        math.ceil(size / _SMALL_BLOCK), cores * math.ceil(size / _LARGE_BLOCK / cores)
    )
    packed = F.shiftleft(F.col("word").cast("bigint"), _COUNT_BITS) + F.col("count")
    bags = (
        entries.repartition(num_blocks, "document")
        .groupBy("document")
        .agg(F.collect_list(packed).alias("bag"))
    )
    return bags.withColumn("seed", F.xxhash64("document", F.lit(seed)))


def _init_random_topics(documents: DataFrame, topics: int) -> RDD:
    """Build document blocks with a random soft topic assignment for each entry.

    In a block, ``used`` is the local vocabulary and ``places`` is each entry's index into it. Assignments
    are summed by document in ``mixes``, and by local word in ``expected``.
    """

    def init_block(rows):
        docs = [
            (doc_id, np.sort(np.array(bag, np.int64)), seed)
            for doc_id, bag, seed in rows
        ]
        if not docs:
            return
        doc_ids, bags, seeds = zip(*docs)
        words, counts = np.divmod(np.concatenate(bags), 1 << _COUNT_BITS)
        is_present = np.bincount(words) > 0
        offsets = np.cumsum([0, *map(len, bags)]).tolist()
        vocab = np.flatnonzero(is_present)
        vocab_indices = (np.cumsum(is_present, dtype=np.int32) - 1)[words]
        mixtures = np.zeros((len(doc_ids), topics))
        expected_counts = np.zeros((len(vocab), topics))
        for mixture, seed, (start, end) in zip(mixtures, seeds, pairwise(offsets)):
            assignments = np.random.default_rng(abs(seed)).random((end - start, topics))
            assignments *= (counts[start:end] / assignments.sum(axis=1))[:, None]
            mixture += assignments.sum(axis=0)
            expected_counts[vocab_indices[start:end]] += assignments
        block = {
            "names": doc_ids,
            "borders": offsets,
            "places": vocab_indices,
            "counts": counts.astype(np.uint8),
        }
        yield block | {"used": vocab, "mixes": mixtures, "expected": expected_counts}

    return documents.rdd.mapPartitions(init_block)


def _reassign_topics(blocks: RDD, word_probs: Broadcast) -> RDD:
    """Run the E-step: reassign each entry using its document's mixture and its word's probability in each topic."""

    def run_e_step(block):
        block_probs = word_probs.value[block["used"]]
        vocab_indices = block["places"].astype(np.intp)
        mixtures = block["mixes"] + (DOCUMENT_PRIOR - 1)
        update_factors = np.zeros_like(block_probs)
        for mixture, (start, end) in zip(mixtures, pairwise(block["borders"])):
            doc_probs = block_probs.take(vocab_indices[start:end], axis=0)
            scaled_counts = block["counts"][start:end] / doc_probs.dot(mixture)
            update_factors[vocab_indices[start:end]] += scaled_counts[:, None].dot(
                mixture[None]
            )
            mixture *= scaled_counts.dot(doc_probs)
        return block | {"mixes": mixtures, "expected": block_probs * update_factors}

    return blocks.map(run_e_step)


def _sum_expected_counts(blocks: RDD, words: int) -> np.ndarray:
    def merge_counts(*partials):
        total = np.zeros((words, partials[0][1].shape[1]))
        for vocab, expected_counts in partials:
            total[vocab] += expected_counts
        return slice(None), total

    return merge_counts(
        blocks.map(lambda block: (block["used"], block["expected"])).treeReduce(
            merge_counts
        )
    )[1]


def _infer_topic_weights(blocks: RDD, word_probs: Broadcast) -> RDD:
    """Estimate each document's posterior mean weights for the fitted topics by variational inference."""

    def infer_block(block):
        block_probs = word_probs.value[block["used"]]
        for doc_id, mixture, (start, end) in zip(
            block["names"], block["mixes"], pairwise(block["borders"])
        ):
            doc_probs = block_probs[block["places"][start:end]].T.copy()
            counts = block["counts"][start:end].astype(float)
            delta = math.inf
            while delta > _SETTLED * len(mixture):
                # x - 1/2 approximates exp(digamma(x)).
                exp_digamma = mixture + (DOCUMENT_PRIOR - 0.5)
                previous = mixture
                mixture = exp_digamma * doc_probs.dot(
                    counts / exp_digamma.dot(doc_probs)
                )
                delta = abs(mixture - previous).sum()
            weights = mixture + DOCUMENT_PRIOR
            yield doc_id, (weights / weights.sum()).tolist()

    return blocks.flatMap(infer_block)
