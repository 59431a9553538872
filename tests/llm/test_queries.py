"""Tests for the queries and pipeline on the sample corpus, and for all operators on edge-case and empty input."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from chatledger.llm import queries
from chatledger.llm.decontamination import flag_contamination
from chatledger.llm.embedding_dedup import link_embeddings
from chatledger.llm.html_extraction import extract_articles, train_labeller
from chatledger.llm.jaccard_join import link_documents
from chatledger.llm.language_id import identify_languages, train_language_model
from chatledger.llm.line_dedup import dedup_lines
from chatledger.llm.pieces import decode_pieces, encode_pieces
from chatledger.llm.queries import (
    COUNTING_TOKENIZER,
    PIECE_MODEL,
    read_table,
    get_vocabulary_path,
)
from chatledger.llm.substring_dedup import remove_repeats
from chatledger.llm.token_counts import count_tokens
from chatledger.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

OPERATORS = {
    "n_tokens": lambda df: count_tokens(df, get_vocabulary_path(COUNTING_TOKENIZER)),
    "n_dropped": dedup_lines,
    "text": lambda df: extract_articles(df, train_labeller(df, layouts=32, epochs=1)),
    "n_links": partial(link_embeddings, id="doc_id"),
    "n_pieces": lambda df: encode_pieces(df, get_vocabulary_path(PIECE_MODEL)),
    "n_removed": remove_repeats,
    "contaminated": lambda df: flag_contamination(df, df, item_id="doc_id"),
    "class_id": lambda df: link_documents(df).fillna({"class_id": -1}),
    "predicted": lambda df: score_toxicity(
        df, train_toxicity_model(df, df, label="label")
    ),
    "lang_pred": lambda df: identify_languages(df, train_language_model(df)),
}


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Build an edge-case DataFrame.

    Covers nulls in every input column, duplicate rows and ids, a very long text,
    invalid UTF-8 and conflicting column names.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(map(str, range(40_000))) + " end",
        "twice",
        "twice",
        "no id",
    ]
    df = documents(spark, texts, [*range(len(texts) - 3), 3, 3, None])
    df = df.union(spark.sql("SELECT 100L, CAST(X'61FF62E2' AS STRING)"))
    inject_nulls = partial(F.when, F.col("doc_id") % 3 > 0)
    columns = {
        "html": F.col("text"),
        "lang": inject_nulls("en"),
        "label": inject_nulls(1),
    }
    columns["embedding"] = inject_nulls(F.array(F.length("text")))
    return with_conflicting_columns(df.withColumns(columns))


def run_concurrently(check, cases) -> None:
    """Run `check` on each case in a thread pool, since a single small query uses few cores."""
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(check, cases))


@pytest.mark.parametrize("condition", ["true", "false"], ids=["odd", "empty"])
def test_operators_return_result_per_row_and_preserve_other_columns(
    odd_rows, condition
):
    df = odd_rows.where(condition)
    expected = collect_by_id(df, "doc_id", "html")

    def check_operator(output_col: str) -> None:
        input_df = (
            df
            if output_col == "text"
            else df.withColumn(output_col.upper(), F.lit(None))
        )
        rows = OPERATORS[output_col](input_df).collect()
        assert sorted(((row.doc_id, row.html) for row in rows), key=str) == sorted(
            expected, key=str
        ), output_col
        assert all(row[output_col] is not None for row in rows), output_col
        assert all(
            row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
        ), output_col

    run_concurrently(check_operator, OPERATORS)


@pytest.mark.parametrize("condition", ["true", "false"], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_input(
    spark, sample_dir, odd_rows, condition
):
    input_df = odd_rows.where(condition).withColumns(
        {"n_chars": F.lit(0).cast("long"), "n_lines": F.lit("mine")}
    )

    def check_stage(stage) -> None:
        result_df = stage(spark, input_df, sample_dir)
        assert bool(result_df.collect()) == (condition == "true")
        assert (
            result_df.dtypes == input_df.dtypes
            or stage is corpus_pipeline.encode_documents
        )

    run_concurrently(check_stage, dict(corpus_pipeline.STAGES).values())


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{sample_dir}/documents.parquet')"
        )
        assert sorted(map(tuple, query(spark, sample_dir).collect())) == sorted(
            conn.sql(sql).fetchall()
        )


def test_line_dedup_plan_has_no_python_udfs(spark, sample_dir, capsys):
    queries.line_dedup(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_token_counts_and_piece_ids_match_reference_libraries(spark, sample_dir, docs):
    texts = collect_by_id(docs, "text")
    tokenizer = Tokenizer.from_file(get_vocabulary_path(COUNTING_TOKENIZER))
    token_counts = map(len, tokenizer.encode_batch(texts))
    expected_counts = [
        (len(text.encode()), n_tokens, n_tokens > 2048)
        for text, n_tokens in zip(texts, token_counts)
    ]
    assert (
        collect_by_id(
            queries.token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
        )
        == expected_counts
    )
    expected_ids = SentencePieceProcessor(
        model_file=get_vocabulary_path(PIECE_MODEL)
    ).encode(texts)
    encoded_df = queries.piece_encoding(spark, sample_dir)
    assert collect_by_id(encoded_df, "piece_ids", "round_trip") == [
        (ids, True) for ids in expected_ids
    ]


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, docs):
    results = queries.language_id(spark, sample_dir).join(docs, "doc_id").toPandas()
    assert list(results.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in results.doc_id
    ]
    assert (results.lang_pred == results.lang)[
        results.held_out
    ].mean() > 0.99 and results.score.between(0, 1).all()


def test_toxicity_metrics_on_held_out_documents(spark, sample_dir):
    large_sample_dir = sample_dir.removesuffix("0.01") + "0.1"
    results = (
        queries.toxicity(spark, large_sample_dir)
        .join(read_table(spark, large_sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(results.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in results.doc_id
    ]
    toxic, non_toxic = (
        results[results.held_out & (results.toxic == label)] for label in (1, 0)
    )
    assert (toxic.score.to_numpy()[:, None] > non_toxic.score.to_numpy()).mean() > 0.97
    assert toxic.predicted.mean() > 0.75 and non_toxic.predicted.mean() < 0.01


def test_pipeline_removes_duplicate_documents_shared_lines_and_contamination(
    spark, sample_dir, docs
):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    decoded_df = decode_pieces(encoded_df, get_vocabulary_path(PIECE_MODEL))
    texts = [text for text in collect_by_id(decoded_df, "text") if text.strip()]
    lines = [
        line
        for text in texts
        for line in set(text.split("\n"))
        if len(line.strip()) >= 10
    ]
    assert len(set(texts)) == len(texts) > 0.85 * docs.count() and len(
        set(lines)
    ) == len(lines)
    assert (
        flag_contamination(decoded_df, read_table(spark, sample_dir, "benchmark"))
        .where("contaminated")
        .isEmpty()
    )
    assert decoded_df.where("NOT round_trip OR n_chars != length(text)").isEmpty()
