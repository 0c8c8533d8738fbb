"""Expressions for parsing numbers and timestamps from the string cells of a capture."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapwarden.schema import FLOW_TIME_FORMAT

# Inferred column types, ordered from narrowest to widest.
CELL_TYPES = ("empty", "integer", "double", "string")

_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DECIMAL = rf"\A *+{_NUMBER} *+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DOUBLE = rf"\A *+(?:{_NUMBER}|NaN|-?Infinity) *+\z"
_NON_FINITE = r"(?i)\A *+[+-]?(nan|inf|infinity) *+\z"

# Comma-terminated cells with no letters or padding and too few digits to overflow a double.
_PLAIN_NUMERIC_CELLS = r"\A(?:[-.0-9]{1,300}+,)*+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def nullify_non_finite(numbers: Column) -> Column:
    """Replace NaN and infinite array elements with null."""
    return F.transform(numbers, lambda number: F.when(is_finite(number), number))


def parse_numbers(cells: Column) -> Column:
    """Parse a string array as doubles, with null for any cell that is not a finite decimal number.

    Spark's cast alone would also accept ``1d``, ``0x1p3`` or a tab-padded number. Most rows contain
    only plain numbers and pass a single regex check, so only the rest are validated cell by cell.
    """

    def nullify_invalid(cell: Column) -> Column:
        is_number = (cell == "0") | (
            cell.rlike(_DECIMAL) & is_finite(cell.try_cast("double"))
        )
        return F.when(is_number, cell)

    is_plain = F.concat(F.concat_ws(",", cells), F.lit(",")).rlike(_PLAIN_NUMERIC_CELLS)
    numbers = F.when(is_plain, cells).otherwise(F.transform(cells, nullify_invalid))
    return numbers.try_cast("array<double>")


def is_non_finite_literal(cell: Column) -> Column:
    """Check whether a cell is a NaN or infinity literal, ignoring case."""
    return cell.rlike(_NON_FINITE)


def infer_cell_type_index(cell: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that matches a cell."""
    return (
        F.when(cell == "", 0)
        .when((cell == "0") | cell.rlike(_INTEGER), 1)
        .when(cell.rlike(_DOUBLE), 2)
        .otherwise(3)
    )


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def epoch_seconds(text: Column, time_format: str = FLOW_TIME_FORMAT) -> Column:
    """Parse a fixed-width UTC timestamp to epoch seconds, returning null for any other string.

    The UTC offset is parsed as part of the string, so the session time zone has no effect.
    """
    timestamp = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(time_format + "X"))
    return F.when(
        F.length(text) == len(time_format.replace("'", "")), F.unix_seconds(timestamp)
    )
