"""Near-duplicate detection of query texts against a set of target texts.

Similarity is the Jaccard index of two texts' sets of five-character shingles.
"""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.text import shingles
from chatledger.operators.joins import lookup_join, union_by_name, semi_join, anti_join
from chatledger.operators.ranking import top_k
from chatledger.workspace import IntermediateTables, materialize

logger = logging.getLogger(__name__)

SHINGLE_WIDTH = 5
# Number of MinHash values per LSH band.
_ROWS_PER_BAND = 5
# Maximum probability that LSH misses a qualifying pair and leaves it to the exact search. Sets the band count.
_MAX_MISS_RATE = 0.002
# Approximate number of targets in the first exact-search batch, and the growth factor of the cumulative total.
_FIRST_WAVE, _WAVE_GROWTH = 256, 8
# Number of 64-bit words in a text's parity bitmap.
_PARITY_WORDS = 8
# Characters tokenized per task, kept low enough to group and sort the tokens in memory.
_CHARS_PER_TASK = 2_000_000
# Maximum number of token frequencies to broadcast. Rarer tokens are still searched, ordered by hash.
_RANKED_TOKENS = 500_000
# Approximate maximum number of target bitmaps collected into one row.
_BUNDLE = 2**15
_EPSILON = 1e-9


def find_near_duplicates(
    texts: DataFrame, accept: float = 0.7, search_threshold: float = 0.8, tries: int = 3
) -> DataFrame:
    """Find a ``match`` among the targets, with its ``similarity``, for each query (non-``target``) ``text``.

    Every query with a match of at least ``search_threshold`` is returned, and any match of at least ``accept``
    is accepted. Each query is first compared with its ``tries`` most frequent MinHash LSH candidates, which
    resolves most texts in a near-duplicate cluster. The rest go through an exact search over growing batches
    of targets, which stops for each query at its first match or when the targets are exhausted.

    Tokens are much larger than their source text, so they are recomputed and only prefixes are shuffled.
    """
    spark = texts.sparkSession
    with_ids = texts.withColumn("textId", F.xxhash64("text"))
    with IntermediateTables(spark) as checkpoints:

        def verify_candidates(
            pairs: DataFrame, queries: DataFrame, targets: DataFrame
        ) -> DataFrame:
            best, totals = checkpoints.store_with(
                _select_best_matches(_with_pair_texts(pairs, queries, targets)),
                pairs=F.sum("compared"),
            )
            logger.debug("Compared %d pairs.", totals["pairs"] or 0)
            return best.filter(F.col("similarity") >= accept)

        texts, totals = checkpoints.store_with(
            with_ids, targets=F.count_if("target"), length=F.sum(F.length("text"))
        )
        queries = texts.filter("NOT target")
        targets = texts.filter("target")
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            (totals["length"] or 0) // _CHARS_PER_TASK,
        )
        num_bands = math.ceil(
            -math.log(_MAX_MISS_RATE) / search_threshold**_ROWS_PER_BAND
        )
        buckets = [
            _minhash_buckets(_tokenize(df, num_partitions), num_bands, _ROWS_PER_BAND)
            for df in (queries, targets)
        ]
        matches = [
            verify_candidates(_lsh_candidate_pairs(*buckets, tries), queries, targets)
        ]

        frequent_tokens = _most_frequent_tokens(
            checkpoints.store(
                _tokenize(targets, num_partitions).groupBy("token").count()
            )
        )
        target_prefixes = checkpoints.store(
            _prefix_tokens(
                _tokenize(targets, num_partitions), frequent_tokens, search_threshold
            )
        )
        query_prefixes = _prefix_tokens(
            _tokenize(anti_join(queries, matches[0], ["textId"]), num_partitions),
            frequent_tokens,
            search_threshold,
        )
        candidate_prefixes = checkpoints.store(
            _prune_prefixes(
                query_prefixes, target_prefixes, totals["targets"], search_threshold
            )
        )
        candidate_queries = checkpoints.store(
            semi_join(queries, candidate_prefixes, ["textId"])
        )
        for batch_filter in _target_batch_filters(totals["targets"]):
            unmatched_prefixes = anti_join(
                candidate_prefixes, union_by_name(matches), ["textId"]
            )
            if unmatched_prefixes.isEmpty():
                break
            pairs = _prefix_candidate_pairs(
                unmatched_prefixes,
                target_prefixes.filter(batch_filter),
                search_threshold,
            )
            matches.append(
                verify_candidates(
                    pairs, candidate_queries, targets.filter(batch_filter)
                )
            )
        return materialize(
            _with_pair_texts(union_by_name(matches), queries, targets).select(
                "text", "match", "similarity"
            )
        )


def _tokenize(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Explode texts into one ``token`` per shingle, repartitioning first so grouping by text needs no extra shuffle."""
    shingles_df = texts.repartition(num_partitions, "textId").withColumn(
        "piece", F.explode(shingles("text", SHINGLE_WIDTH))
    )
    return shingles_df.select("textId", F.xxhash64("piece").alias("token"))


def _minhash_buckets(
    tokens: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    minhashes = [
        F.min(F.hash("token", "band", F.lit(rows_per_band * rows_per_band + row)))
        for row in range(rows_per_band)
    ]
    return (
        tokens.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("textId", "band")
        .agg(F.xxhash64("band", *minhashes).alias("bucket"))
        .drop("band")
    )


def _lsh_candidate_pairs(
    query_buckets: DataFrame, target_buckets: DataFrame, tries: int
) -> DataFrame:
    """Sample up to ``tries`` targets per bucket, then pair each query with its ``tries`` most frequent candidates."""
    targets = target_buckets.select("bucket", F.col("textId").alias("matchId"))
    sampled_targets = top_k(
        targets, ["bucket"], [F.xxhash64("bucket", "matchId")], tries
    )
    collisions = (
        lookup_join(query_buckets, sampled_targets, ["bucket"], "inner")
        .groupBy("textId", "matchId")
        .count()
    )
    return top_k(collisions, ["textId"], [F.desc("count"), "matchId"], tries).select(
        "textId", "matchId"
    )


def _most_frequent_tokens(counts: DataFrame) -> DataFrame:
    """Return the tokens with the highest ``count``, up to the broadcast limit."""
    capacity = _RANKED_TOKENS
    # Safe to collect: the number of distinct counts grows only with the square root of their sum.
    for frequency, num_tokens in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        capacity -= num_tokens
        if capacity < 0:
            return counts.filter(F.col("count") > frequency)
    return counts


def _prefix_tokens(
    tokens: DataFrame, frequent_tokens: DataFrame, threshold: float
) -> DataFrame:
    """Return each text's prefix: every ``token`` that could be the first it shares with a match.

    Rows include the number of tokens from that position on (``left``) and the text's ``size`` and ``parity``.
    Any global token order finds every match; ordering ``frequent_tokens`` last just reduces false positives.
    """
    by_frequency_desc = Window.partitionBy("textId").orderBy(
        F.desc_nulls_last("count"), "token"
    )
    return (
        tokens.join(F.broadcast(frequent_tokens), "token", "left")
        .withColumn("left", F.row_number().over(by_frequency_desc))
        .join(_parity_bitmaps(tokens).hint("merge"), "textId")
        .filter(F.col("left") >= threshold * F.col("size") - _EPSILON)
        .drop("count")
    )


def _parity_bitmaps(tokens: DataFrame) -> DataFrame:
    """Compute each text's ``size`` and XOR bitmap. Hamming distance between bitmaps is a lower bound on differing tokens."""
    word_index = F.pmod(F.shiftright("token", 6), _PARITY_WORDS)
    bit_mask = F.expr("shiftleft(1L, CAST(token & 63 AS INT))")
    words = [
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    ]
    return tokens.groupBy("textId").agg(
        F.count("*").alias("size"), F.array(*words).alias("parity")
    )


def _target_batch_filters(num_targets: int) -> Iterator[Column]:
    """Yield filters that split the targets into growing batches, with each target in exactly one."""
    start, end = 0, _FIRST_WAVE
    while start < num_targets:
        yield F.pmod("textId", F.lit(num_targets)).between(start, end - 1)
        start, end = end, end * _WAVE_GROWTH


def _prune_prefixes(
    query_prefixes: DataFrame,
    target_prefixes: DataFrame,
    num_targets: int,
    threshold: float,
) -> DataFrame:
    """Keep the prefixes that yield a pair in ``_prefix_candidate_pairs``. Most don't, and skip the batched search."""
    salt = F.pmod("textId", F.lit(num_targets // _BUNDLE + 1))
    target_bitmaps = (
        target_prefixes.groupBy("token", "size", "left", salt)
        .agg(F.collect_list("parity"))
        .toDF("matchToken", "matchSize", "matchLeft", "part", "parities")
    )
    is_candidate = _passes_position_filter(threshold) & F.exists(
        "parities", lambda parity: _passes_bitmap_filter(parity, threshold)
    )
    return query_prefixes.join(
        target_bitmaps,
        (F.col("token") == F.col("matchToken")) & is_candidate,
        "left_semi",
    )


def _prefix_candidate_pairs(
    query_prefixes: DataFrame, target_prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that may reach ``threshold``, using length, prefix, position (Xiao et al., 2008) and bitmap filters.

    Overlap is bounded by the tokens remaining in either text from their first common token. This is checked
    once per length and position rather than per target, so a cluster of near misses is pruned in one check.
    """
    position_keys = ["token", "matchSize", "matchLeft"]
    target_prefixes = target_prefixes.select(
        "token", "size", "left", "textId", "parity"
    ).toDF(*position_keys, "matchId", "matchParity")
    token_matches = lookup_join(
        query_prefixes,
        target_prefixes.select(*position_keys).distinct(),
        ["token"],
        "inner",
    )
    return (
        lookup_join(
            token_matches.filter(_passes_position_filter(threshold)),
            target_prefixes,
            position_keys,
            "inner",
        )
        .filter(_passes_bitmap_filter(F.col("matchParity"), threshold))
        .select("textId", "matchId")
        .distinct()
    )


def _min_overlap(threshold: float) -> Column:
    """Return the minimum number of tokens a pair must share to reach ``threshold``."""
    return threshold / (1 + threshold) * (F.col("size") + F.col("matchSize")) - _EPSILON


def _passes_position_filter(threshold: float) -> Column:
    return F.least("left", "matchLeft") >= _min_overlap(threshold)


def _passes_bitmap_filter(parity: Column, threshold: float) -> Column:
    hamming_distance = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(parity[i]))
        for i in range(_PARITY_WORDS)
    )
    return hamming_distance <= F.col("size") + F.col("matchSize") - 2 * _min_overlap(
        threshold
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """Return each query's best ``matchId``, its ``similarity`` and the number of targets ``compared``."""
    text_shingles, match_shingles = (
        shingles(column, SHINGLE_WIDTH).alias(column) for column in ("text", "match")
    )
    overlap = F.size(F.array_intersect("text", "match"))
    return (
        # Use a generator so the shingles are computed once, however often the columns are referenced.
        pairs.select(
            "textId",
            "matchId",
            F.inline(F.array(F.struct(text_shingles, match_shingles))),
        )
        .withColumn(
            "similarity", overlap / (F.size("text") + F.size("match") - overlap)
        )
        .groupBy("textId")
        .agg(
            F.max(F.struct("similarity", "matchId")).alias("best"),
            F.count("*").alias("compared"),
        )
        .select("textId", "best.*", "compared")
    )


def _with_pair_texts(
    pairs: DataFrame, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Join each pair to its query text (``text``) and target text (``match``)."""
    with_text = lookup_join(
        pairs, queries.select("textId", "text"), ["textId"], "inner"
    )
    return lookup_join(
        with_text,
        targets.select("textId", "text").toDF("matchId", "match"),
        ["matchId"],
        "inner",
    )
