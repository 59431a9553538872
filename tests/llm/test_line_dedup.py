"""Tests that duplicate lines are kept only in their first document, including across batches and compactions."""

import pytest

from chatledger.llm.line_dedup import LineIndex, Run, dedup_lines
from tests.llm.corpus import collect_by_id, documents


def test_normalises_keys_skips_short_lines_and_prefers_lowest_doc_id(spark):
    texts = {
        7: "A shared line\nnine char\nÉcole normale\nmine, twice over\nmine, twice over",
        3: "a shared LINE\na shared line\nnine char\nten chars!",
        9: " \tA SHARED LINE\r\nécole normale\n\nten chars!\n a shared line\n",
        11: "a shared line",
        12: None,
    }
    deduped_df = dedup_lines(documents(spark, list(texts.values()), list(texts)))
    assert collect_by_id(deduped_df, "text", "n_lines", "n_dropped") == [
        (texts[3], 4, 0),
        ("nine char\nÉcole normale\nmine, twice over\nmine, twice over", 5, 1),
        ("école normale\n\n a shared line\n", 6, 2),
        ("", 1, 1),
        ("", 1, 0),
    ]


def test_rows_with_same_id_are_one_document_and_null_ids_sort_last(spark):
    texts = [
        "the first line",
        "the first line",
        "the first line\nown",
        "own\nthe first line",
        "the first line",
    ]
    deduped_df = dedup_lines(documents(spark, texts, [1, 1, 2, 2, None]), batches=1)
    assert collect_by_id(deduped_df, "text") == [
        "the first line",
        "the first line",
        "own",
        "own",
        "",
    ]


def test_index_supports_persistence_compaction_and_batch_replay(spark, tmp_path):
    def process_batch(batch_id: int):
        index = LineIndex(spark, str(tmp_path), buckets=3, fanout=2)
        text = "\n".join(f"line of batch {number}" for number in range(batch_id + 1))
        return index, collect_by_id(
            index.deduplicate(batch_id, documents(spark, [text], [100 - batch_id])),
            "text",
        )

    for batch_id in (0, 1, 2, 3, 4, 4):
        index, deduped_texts = process_batch(batch_id)
        assert deduped_texts == [f"line of batch {batch_id}"]
    assert index.runs() == [Run(0, 3, 2), Run(4, 4, 0)]
    assert index.read(Run(0, 3, 2)).count() == 4 and len(index.superseded()) == 6
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="older"):
        process_batch(2)
    with pytest.raises(ValueError, match="buckets"):
        LineIndex(spark, str(tmp_path), buckets=4)

    joined_df = index.read(Run(4, 4, 0)).join(
        index.read(Run(0, 3, 2)).hint("merge"), ["high", "low"], "left_anti"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
