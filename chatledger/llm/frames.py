"""Column helpers that let operators run on any DataFrame without name collisions or relying on its ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def digest(content: Column) -> Column:
    """Return a 16-byte content hash to use as a key in place of ids, which may be null or duplicated."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def stash_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns and give the input columns temporary names, which ``restore_columns`` reverts."""
    stashed_names = [f"given{index}" for index in range(len(rows.columns))]
    return rows.select("*", *working_columns.values()).toDF(
        *stashed_names, *working_columns
    )


def restore_columns(
    stashed: DataFrame, rows: DataFrame, result_columns: dict[str, Column]
) -> DataFrame:
    """Restore the columns renamed by ``stash_columns`` and add the results, replacing columns of the same name."""
    pending = {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    restored = [
        pending.pop(name.lower(), F.col(f"given{index}").alias(name))
        for index, name in enumerate(rows.columns)
    ]
    return stashed.select(*restored, *pending.values())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
