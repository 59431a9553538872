"""Tests for splitting rows with a key bitmap filter."""

import pytest

from chatledger.operators import joins


@pytest.mark.parametrize(("words", "most_strays"), [(2**19, 2), (1, 900)])
def test_bitmap_split_has_no_false_negatives_or_lost_rows_at_any_fill_ratio(
    spark, monkeypatch, words, most_strays
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)

    split_dfs = joins.split_by_key_bitmap(
        spark.range(1000), spark.range(0, 1000, 10), ["id"]
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )

    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert (
        set(range(0, 1000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= 100 + most_strays
    )
