"""Column expressions for parsing, validating and rounding numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Multiplying by 2^27 + 1 splits a double into high and low parts whose products are exact (Dekker, 1971).
VELTKAMP_SPLITTER = 2.0**27 + 1


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse a decimal string as an integer: '2.0' gives 2 and '2.5' gives null."""
    value = finite_number(text)
    return F.when(value == F.rint(value), value.try_cast("int"))


def round_exact(value: Column, places: int) -> Column:
    """Round a double half to even, based on its exact binary value. Never returns negative zero.

    ``round`` and ``bround`` use the shortest decimal representation, so they treat 0.025 as a tie even
    though the double is slightly larger. Here the floating-point error from scaling breaks such false ties.
    """
    scale = 10.0**places
    scaled = value * scale
    split_product = value * VELTKAMP_SPLITTER
    high_part = split_product - (split_product - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    nearest = F.rint(scaled)
    rounded = F.when(
        F.abs(scaled - nearest) == 0.5, F.rint(scaled + F.signum(error) / 4)
    ).otherwise(nearest)
    return rounded / scale + 0.0


def whole_percent(share: Column) -> Column:
    """Convert a fraction to an integer percentage, rounding half away from zero."""
    return F.round(share * 100).try_cast("int")
