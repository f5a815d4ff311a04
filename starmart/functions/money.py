"""Money arithmetic with the rounding of the warehouse.

Amounts are doubles on purpose.  They are rounded to cents by multiplying by 100 in double
precision, rounding half away from zero and dividing by 100.  ``round(x, 2)`` on a double would
round the decimal expansion instead and turns 1.005 into 1.01; this form gives 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(x: Column) -> Column:
    """Round a double amount to cents, half away from zero, computed on ``x * 100``."""
    return F.round(x * F.lit(100.0), 0) / F.lit(100.0)


def gross_amount(price: Column | str = "unit_price", quantity: Column | str = "quantity") -> Column:
    """Price times quantity, in cents."""
    return round_cents(_col(price) * _col(quantity))


def net_amount(price: Column | str = "unit_price", quantity: Column | str = "quantity",
               discount: Column | str = "discount_pct") -> Column:
    """Discounted amount from the unrounded product, in cents; discounts above 1 make it negative."""
    return round_cents(_col(price) * _col(quantity) * (F.lit(1.0) - _col(discount)))
