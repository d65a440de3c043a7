"""Numeric parsing and handling of missing, out-of-range and near-zero values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnan, least, lit, rint, try_divide, when

# ASCII digits with an optional sign, decimal point, exponent and surrounding ASCII whitespace.
# A plain cast would also accept "17d", "0x1p3", "nan" and "inf".
DECIMAL_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

_LARGEST_EXACT_DOUBLE = 2.0**53


def double(value: float | None) -> Column:
    """Return a double literal, or a null of type double for ``None``."""
    return lit(None).cast("double") if value is None else lit(float(value))


def parse_number(text: Column, below: float = math.inf) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or its magnitude is at least ``below``."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < below), number)


def parse_whole_number(text: Column, data_type: str) -> Column:
    """Parse a string as an integer that fits ``data_type``, or return null: ``48.0`` gives 48 and ``48.5`` gives null.

    IDs too large to represent exactly as doubles are parsed as decimals.
    """
    number = parse_number(text)
    as_double = _cast_if_whole(text.try_cast("double"), data_type)
    as_decimal = _cast_if_whole(text.try_cast("decimal(38, 18)"), data_type)
    return when(F.abs(number) < _LARGEST_EXACT_DOUBLE, as_double).when(
        number.isNotNull(), as_decimal
    )


def _cast_if_whole(number: Column, data_type: str) -> Column:
    return when(number % 1 == 0, number.try_cast(data_type))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, keeping all other values, including infinities."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def clip(value: Column, low: float | None = 0.0, high: float | None = 1.0) -> Column:
    """Clip a value to ``[low, high]``. Null and NaN return null, and ``None`` disables a bound."""
    return when(value <= math.inf, least(greatest(value, double(low)), double(high)))


def outside_unit_range(value: Column) -> Column:
    """Return whether a value is below 0 or above 1. NaN returns false."""
    return (value < 0) | ((value > 1) & ~isnan(value))


def snap_to_zero(value: Column, tolerance: float = 1e-12) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def rounded_percentage(numerator: Column, denominator: Column | float) -> Column:
    """Return ``100 * numerator / denominator`` rounded half to even at two decimals, or null if the denominator is 0.

    Scaling before dividing preserves exact rounding ties.
    """
    return rint(try_divide(numerator * 10000.0, lit(denominator))) / 100
