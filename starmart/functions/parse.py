"""Strict parsers for contract text.

Spark's own casts are lenient (``'2024-1-5'`` is a timestamp, ``'1d'`` a double) and raise under
ANSI mode, so each parser guards ``try_cast`` with a pattern that states the accepted form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD with an optional HH:MM:SS, nothing else (no T, no zone offset).
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def parse_timestamp(c: Column) -> Column:
    """Timestamp without zone, or null when the text is not a real day in the contract form."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_decimal(c: Column) -> Column:
    """Double, or null when the text is not a plain decimal number."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def whole_value(c: Column) -> Column:
    """The number as a double when it is a whole number in int range, else null."""
    d = parse_decimal(c)
    return F.when((d == F.floor(d)) & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX)), d)


def parse_whole(c: Column) -> Column:
    """Int for a whole number such as ``'3'`` or ``'3.0'``; null for ``'2.5'``, ``'two'`` or overflow."""
    return whole_value(c).cast("int")
