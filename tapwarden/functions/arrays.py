"""Helpers for packing numeric columns into an array column and unpacking them."""

import json
import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, slashes, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a number as a SQL expression that round-trips to the same double."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions in a single JVM call."""
    return F.expr(f"array({', '.join(expressions)})")


def columns_to_array(names: Iterable[str], element_type: str = "double") -> Column:
    """Pack the named columns into a single array column."""
    return array_of(map(quoted, names)).cast(f"array<{element_type}>")


def array_to_column_exprs(
    array: str, names: Sequence[str], exclude: Iterable[str] = ()
) -> list[str]:
    """Return SQL expressions that unpack an array into named columns, skipping ``exclude``."""
    excluded_names = set(exclude)
    return [
        f"get({quoted(array)}, {index}) AS {quoted(name)}"
        for index, name in enumerate(names)
        if name not in excluded_names
    ]


def literal_array(
    values: Iterable[float | str | None], element_type: str = "double"
) -> Column:
    """Build an array literal, passing the values as JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_where(array: Column | str, predicate: Callable[..., Column]) -> Column:
    """Count the elements matching a predicate, which takes the element and optionally its index."""
    return F.size(F.filter(array, predicate))


def count_nulls(array: Column | str) -> Column:
    """Count the null elements in an array."""
    return count_where(array, lambda element: element.isNull())


def one_hot(index_col: str, size: int) -> Column:
    """One-hot encode ``index_col`` as a float array of length ``size``."""
    return array_of(
        f"float({quoted(index_col)} = {position})" for position in range(size)
    )
