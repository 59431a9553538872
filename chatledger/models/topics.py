"""Topic modelling of stream chat with latent Dirichlet allocation."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.models.lda import fit_topics
from chatledger.sources.tables import empty_dataframe
from chatledger.workspace import IntermediateTables

TOPIC_MIX_SCHEMA = {
    "videoId": "string",
    "topic": "int",
    "weight": "double",
    "topTerms": "string",
}

# Japanese and Chinese are written without spaces, so they are tokenised into overlapping character bigrams.
_UNSPACED_SCRIPT_RANGES = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{2,}}"
_CHAR_BIGRAM_PATTERN = rf"(?=([{_UNSPACED_SCRIPT_RANGES}]{{2}}))."


def extract_topic_terms(body: Column | str) -> Column:
    """Extract the distinct terms of a message, excluding URLs, digits, punctuation and emoji."""
    cleaned = F.regexp_replace(F.lower(body), r"https?://\S*", " ")
    words = F.regexp_extract_all(cleaned, F.lit(_WORD_PATTERN), 0)
    return F.array_union(
        words, F.regexp_extract_all(cleaned, F.lit(_CHAR_BIGRAM_PATTERN), 1)
    )


def infer_stream_topics(
    chats: DataFrame,
    topics: int = 12,
    num_buckets: int = 2**16,
    passes: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Return each stream's ``weight`` for every topic, summing to 1, with the topic's most distinctive terms.

    Each stream is one document, and every pass trains on all of them. All terms are kept and hashed into
    ``num_buckets`` buckets. Bucket counts are log2-scaled per stream, which keeps spam from dominating and
    bounds the size of the busiest stream. A stream with no terms gets the uniform prior mixture.
    """
    spark = chats.sparkSession
    bucket = F.pmod(F.hash(F.xxhash64("term")), F.lit(num_buckets))
    with IntermediateTables(spark) as intermediates:
        term_counts, stats = intermediates.store_with(
            chats.select(
                "videoId", F.explode_outer(extract_topic_terms("body")).alias("term")
            )
            .groupBy("videoId", "term")
            .count()
            .withColumn("bucket", F.when(F.col("term").isNotNull(), bucket)),
            terms=F.count("term"),
        )
        if not stats["terms"]:
            return empty_dataframe(spark, TOPIC_MIX_SCHEMA)
        log_count = F.ceil(F.log2(F.sum("count") + 1))
        entries = (
            term_counts.groupBy("videoId", "bucket")
            .agg(log_count)
            .toDF("document", "word", "count")
        )
        counts, mixtures = fit_topics(
            entries, stats["terms"], topics, num_buckets, passes, seed
        )
        labels = F.lit(_label_topics(counts, term_counts))
    weights = mixtures.select(
        F.col("document").alias("videoId"),
        F.posexplode("weights").alias("topic", "weight"),
    )
    return weights.withColumn("topTerms", labels[F.col("topic")])


def _label_topics(
    counts: np.ndarray, term_counts: DataFrame, num_terms: int = 8
) -> list[str]:
    """Label each topic with the most common term of each bucket that is frequent in it and rare in other topics."""
    relevance = counts * counts / (1 + counts.sum(axis=1, keepdims=True))
    top_buckets = np.argsort(-relevance, axis=0)[:num_terms].T
    totals = (
        term_counts.filter(F.col("bucket").isin(top_buckets.ravel().tolist()))
        .groupBy("bucket", "term")
        .sum("count")
    )
    top_terms = dict(
        totals.groupBy("bucket")
        .agg(F.max_by("term", F.struct("sum(count)", "term")))
        .collect()
    )
    return [
        " ".join(top_terms[bucket] for bucket in topic if bucket in top_terms)
        for topic in top_buckets.tolist()
    ]
