"""Exact money arithmetic with half-up rounding.

Amounts are stored as doubles but summed as exact decimals, so a rounded total
never depends on the order rows were added in. Means and ratios are rounded with
integer division on the exact values, which avoids the double rounding of a
decimal quotient that is first cut to a fixed scale and then rounded again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillsight.functions.parse import _col

# Exact amounts: 6 decimal places, the smallest scale Spark keeps when decimal
# products and quotients lose precision.
MONEY = DecimalType(38, 6)
BEYOND_MONEY = 1e32  # amounts from here on have no exact form, and a sum over them fails


def exact(c) -> Column:
    """An amount as an exact decimal (a double converts through its shortest text form)."""
    return _col(c).cast(MONEY)


def round_half_up(c, places: int = 2) -> Column:
    """Round an exact decimal half-up and return a double."""
    return F.round(_col(c).cast(MONEY), places).cast("double")


def ratio_half_up(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up (away from zero) to ``places``,
    computed exactly. NULL when the denominator is NULL or not positive."""
    num = _col(numerator).cast(MONEY)
    den = _col(denominator).cast(MONEY)
    scale = 10 ** places
    magnitude = F.call_function("div", F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))
