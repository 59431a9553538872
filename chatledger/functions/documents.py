"""Column expressions for schemaless JSON, stored as variants to preserve the original types.

A missing key is a SQL null, while a JSON null is a variant null.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# Maps each Spark type to the name prefixes of the variant types that may be cast to it.
_COMPATIBLE_VARIANT_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "array": ["ARRAY"],
}


def parse_json_strict(text: Column, dtype: str) -> Column:
    """Parse text as exactly one JSON value of the given Spark type, or return null.

    Spark's parser ignores trailing text and returns partial results for truncated documents. To detect both,
    the text is wrapped in an object with its own hash as a final sentinel key, which must also be parsed.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"value": ['), text, F.lit('], "'), sentinel, F.lit('": []}')
    )

    def unwrap(parsed: Column) -> Column:
        is_complete = F.map_keys(parsed) == F.array(F.lit("value"), sentinel)
        return F.when(
            is_complete & (F.size(parsed["value"]) == 1), F.get(parsed["value"], 0)
        )

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return F.transform(
        F.array(
            F.from_json(wrapped, f"map<string, array<{dtype}>>", _STRICT_JSON_OPTIONS)
        ),
        unwrap,
    )[0]


def has_type(variant: Column, *dtypes: str) -> Column:
    """Check whether a variant's type is compatible with any of the given Spark types."""
    schema = F.schema_of_variant(variant)
    return reduce(
        operator.or_,
        (
            schema.startswith(prefix)
            for dtype in dtypes
            for prefix in _COMPATIBLE_VARIANT_TYPES[dtype]
        ),
    )


def member(variant: Column, key: str, dtype: str = "variant") -> Column:
    """Extract a field from a variant, or return null if the key is missing or the variant is not an object."""
    return F.try_variant_get(variant, f'$["{key}"]', dtype)


def cast_variant(variant: Column, dtype: str) -> Column:
    """Cast a variant to ``dtype``, or return null on a type mismatch. Timestamps are ``{"$date": ISO 8601}``."""
    if dtype == "timestamp":
        text = member(variant, "$date", "string")
        return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return F.when(has_type(variant, dtype.partition("<")[0]), variant.try_cast(dtype))
