"""Format identifiers and literals as Spark SQL.

An expression with dozens of terms is much faster to build as one string than as a tree of ``Column``
objects, each of which requires a call into the JVM.
"""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a DOUBLE literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format ``value`` as a hex-encoded STRING literal so quotes, backslashes and ``${}`` are not interpreted."""
    return f"string(X'{value.encode().hex()}')"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert an arbitrarily nested list or dict to a ``data_type`` literal, parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
