"""Predefined queries over a directory of the standard tables (see ``reelmill.sources.tables``).

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. If a query can be expressed in
plain SQL, the sibling module ending in ``_sql`` provides a DuckDB reference implementation, and the tests
compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "ingestion",
    "rankings",
    "recommendations",
    "preparation",
    "exploration",
    "clustering",
    "classification",
    "regression",
    "evaluation",
    "streams",
)


def catalogue() -> dict[str, Query]:
    """Return all queries by name: the public functions defined in ``_QUERY_MODULES``."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
