"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but
the last preserve their input columns. Stages accept null, empty, very long and duplicate rows as
well as empty tables; see each stage's underlying operator for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm.decontamination import decontaminate
from chatledger.llm.frames import restore_columns, stash_columns
from chatledger.llm.jaccard_join import drop_near_duplicates
from chatledger.llm.language_id import filter_by_language, train_language_model
from chatledger.llm.line_dedup import dedup_lines
from chatledger.llm.pieces import encode_pieces
from chatledger.llm.queries import PIECE_MODEL, read_table, get_vocabulary_path
from chatledger.workspace import IntermediateTables, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents it cannot classify confidently.

    This drops null texts, texts without letters, and texts whose top language is no more likely than the rest.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and recompute ``n_chars``. Rows left empty are kept."""
    deduplicated = dedup_lines(
        stash_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    return restore_columns(
        deduplicated,
        docs,
        {"text": F.col("text"), "n_chars": F.length("text").cast("long")},
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``piece_ids``, ``n_pieces`` and ``round_trip``."""
    return encode_pieces(docs, get_vocabulary_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = []
    *cleaning_stages, (_, final_stage) = STAGES
    with IntermediateTables(spark) as intermediates:
        for _, stage in cleaning_stages:
            docs = intermediates.store(stage(spark, docs, sf_dir))
            intermediates.release(*previous_tables)
            previous_tables = [docs]
        return materialize(final_stage(spark, docs, sf_dir))
