"""Pseudonymization of viewer and chat IDs."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def secret(spark: SparkSession, value: str) -> Column:
    """Wrap a secret in a scalar subquery, since a literal would be exposed in query plans and event logs."""
    return spark.createDataFrame(pa.table({"secret": [value]})).scalar()


def pseudonymize_id(identifier: Column | str, salt: Column) -> Column:
    """Return the lowercase hex SHA-1 of an ID with the salt appended. Nulls are preserved."""
    return F.sha1(F.concat(identifier, salt))
