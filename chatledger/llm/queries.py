"""Queries that run each corpus operator on a full table with production settings.

The data directory contains the Parquet tables ``documents``, ``pages``, ``embeddings``, ``benchmark``
and ``labels``. Vocabularies are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm.decontamination import flag_contamination
from chatledger.llm.embedding_dedup import link_embeddings
from chatledger.llm.frames import sanitize_text
from chatledger.llm.html_extraction import extract_articles, train_labeller
from chatledger.llm.jaccard_join import link_documents
from chatledger.llm.language_id import identify_languages, train_language_model
from chatledger.llm.line_dedup import dedup_lines
from chatledger.llm.pieces import encode_pieces
from chatledger.llm.substring_dedup import remove_repeats
from chatledger.llm.token_counts import count_tokens
from chatledger.llm.toxicity import train_toxicity_model, score_toxicity
from chatledger.sources import files

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

LINE_DEDUP_SQL = r"""
WITH pieces AS (
    SELECT doc_id, row_number() OVER () AS row, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, row, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pieces
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id, row
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS content
    FROM words
), starts AS (
    SELECT *, place + 34 <= total AND count(*) OVER (PARTITION BY content) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id, row FROM texts) LEFT JOIN judged USING (row) GROUP BY doc_id, row
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def get_vocabulary_path(filename: str) -> str:
    """Return the path to a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counted = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(COUNTING_TOKENIZER),
    )
    n_bytes = F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document and hash each document's remaining text."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_articles(pages, train_labeller(pages))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and cosine similarity >= 0.98, marking one per cluster as kept."""
    linked = link_embeddings(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece IDs and check that they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), get_vocabulary_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once and hash each document's remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs.select("doc_id", "text"), benchmark).drop("text")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return link_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null ID yields null, excluding the row from training."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
