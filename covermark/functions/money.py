"""Money arithmetic in exact decimals.

Amounts are held as ``decimal(38,6)``. Proration multiplies before it divides,
with operand precisions chosen so that Spark keeps at least 14 fractional
digits before the final half-up rounding; a ``round(x, 4)`` therefore sees the
exact quotient and never rounds twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)


def money(c: Column) -> Column:
    """Cast to the published money type."""
    return c.cast(MONEY)


def prorate(days: Column, term_days: Column, annual: Column, places: int = 4) -> Column:
    """``round(days / term_days * annual, places)`` half up; NULL when the term is 0 or NULL."""
    part, whole = days.try_cast("decimal(7,0)"), term_days.try_cast("decimal(7,0)")
    quotient = part * annual.try_cast("decimal(20,6)") / whole
    # Amounts of more than 14 whole digits leave fewer fractional digits.
    quotient = F.coalesce(quotient, F.try_divide(F.try_multiply(part, annual.try_cast(MONEY)), whole))
    return F.when(
        term_days.isNull() | (term_days == 0), F.lit(None).cast(MONEY)
    ).otherwise(F.round(quotient, places).cast(MONEY))
