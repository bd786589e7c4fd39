"""Column expressions for parsing numeric strings and handling NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal string with an optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"

EPSILON = 1e-9


def parse_number(text: Column) -> Column:
    """Parse a decimal string; return null for other input, such as ``NaN``, ``<5`` or ``12,5``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null, preserving the data type."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero; return null on int overflow."""
    return value.try_cast("int")


def round_to_int(value: Column) -> Column:
    """Round half away from zero; return null on int overflow.

    ``trunc(2x) - trunc(x)`` is exact and avoids the decimal that ``F.round`` allocates per value.
    """
    return ((value * 2).try_cast("bigint") - value.try_cast("bigint")).try_cast("int")


def snap_to_zero(value: Column) -> Column:
    """Set values within ``EPSILON`` of zero to zero, removing floating-point noise."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)
