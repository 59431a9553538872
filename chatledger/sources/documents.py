"""Parse event documents from JSON Lines input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.documents import member, parse_json_strict, cast_variant
from chatledger.schemas import Schema

# Flags which schema fields a document contains; typed columns can't distinguish a missing key from a null.
PRESENT_KEYS = "presentKeys"


def parse_documents(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse the JSON in ``line``, adding the schema's fields, ``wellFormed`` and ``presentKeys``.

    Fields that are missing or have the wrong JSON type become null. No rows are dropped.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in schema)
    # Use a generator to parse only once; the optimizer would inline a projection into downstream filters.
    parsed = F.explode(
        F.array(parse_json_strict(F.col("line"), f"struct<{fields_ddl}>"))
    )
    document = F.col("document")
    presence_flags = [document[name].isNotNull().alias(name) for name in schema]
    return lines_df.select("*", parsed.alias("document")).select(
        *lines_df.columns,
        *[
            _parse_field(document, name, dtype).alias(name)
            for name, dtype in schema.items()
        ],
        document.isNotNull().alias("wellFormed"),
        F.struct(*presence_flags).alias(PRESENT_KEYS),
    )


def _parse_field(document: Column, name: str, dtype: str) -> Column:
    value = document[name]
    if name == "_id":
        value = F.coalesce(member(value, "$oid"), value)
    return cast_variant(value, dtype)
