"""Discovery and lookup of the built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatledger import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions with signature ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
