"""Money arithmetic with decimal rounding, half away from zero.

Amounts arrive as doubles. They are converted to decimals (a double converts
to its shortest decimal text, so 0.1 stays 0.1) before any product or sum, so
rounding happens on the exact decimal result rather than on a binary
approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Exact operands: a product of two cent amounts fits decimal(24,4), and a
# quotient of that by a decimal(16,2) keeps 16 fractional digits, which is
# enough to decide the cent rounding exactly for bases below 10^7.
_PRODUCT = "decimal(24,4)"
_BASE = "decimal(16,2)"


def to_money(col: Column) -> Column:
    """Round a number to cents (half away from zero) as decimal(18,2)."""
    return F.round(col.cast("decimal(38,10)"), 2).cast(MONEY)


def money(col: Column) -> Column:
    """A double amount as an exact decimal with cents."""
    return col.cast("decimal(20,4)")


def money_share(amount: Column, value: Column, base: Column) -> Column:
    """round(amount × value / base, 2); NULL when base is zero or NULL."""
    numerator = (amount.cast("decimal(20,4)") * value.cast("decimal(20,4)")).cast(_PRODUCT)
    denom = base.cast(_BASE)
    return F.when(denom != 0, F.round(numerator / denom, 2).cast(MONEY))


def zero_money() -> Column:
    """Nothing, as a money amount."""
    return F.lit(0).cast(MONEY)
