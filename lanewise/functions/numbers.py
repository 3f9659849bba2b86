"""Strict numeric parsing, null handling and rounding."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def nan_to_null(number: Column | str) -> Column:
    """Convert to double and replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer, or return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal, or return null. A plain cast would accept `12d`, `NaN` and `inf`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def round_scaled(number: Column, factor: int) -> Column:
    """Round the exact product `number * factor` to the nearest integer, with ties to even.

    Floating-point multiplication can create a false tie. Splitting the number into high and low
    parts makes both partial products exact, which recovers the rounding error to break the tie.
    This matches Python's rounding and formatting, whereas Spark's `round` and `bround` use the
    decimal string representation.
    """
    product = number * factor
    high_part = number.cast("float").cast("double")
    error = (high_part * factor - product) + (number - high_part) * factor
    nearest = F.rint(product)
    is_false_tie = (F.abs(product - nearest) == 0.5) & (error != 0)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(is_false_tie, product + F.signum(error) / 2).otherwise(nearest) + 0.0


def round_to_tenth(number: Column) -> Column:
    return round_scaled(number, 10) / 10


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp the number to [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
