"""Strict numeric parsing and arithmetic helpers that return null for undefined results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts also accept 'NaN', '1d' and hexadecimal, which are typos in these feeds.
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def is_finite_positive(value: Column | str) -> Column:
    return F.coalesce(finite_or_null(value) > 0, F.lit(False))


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse an optionally signed integer as type ``kind``, ignoring surrounding whitespace.

    Return null on malformed input or overflow.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing an exponent and surrounding whitespace. Return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def bin_lower_bound(value: Column | str, width: int) -> Column:
    """Round down to a multiple of ``width``. Return null for non-finite values."""
    return F.try_multiply(F.floor(finite_or_null(value) / width), F.lit(width))


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if the array is null, is empty or contains a null."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value),
        F.array_size(values),
    )
