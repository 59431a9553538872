"""Tests that hash sampling selects the distinct rows with the smallest hashes, regardless of duplicates."""

import pytest
from pyspark.sql import functions as F

from chatledger.llm.sampling import hash_sample


def test_samples_rows_with_smallest_hashes_per_group(spark):
    df = spark.range(30_000).selectExpr("id < 5 AS rare", "least(id, 10000) AS value")
    smallest_hash_rows = (
        df.filter("NOT rare").distinct().orderBy(F.xxhash64("rare", "value")).take(40)
    )
    assert sorted(hash_sample(df, 40, "rare", 2).collect()) == sorted(
        smallest_hash_rows + df.filter("rare").collect()
    )
    with pytest.raises(ValueError, match="more than 1"):
        hash_sample(df, 40, "rare")
