"""Display formatting of dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def money(c: Column, decimals: int = 2) -> Column:
    """``₹1,234.50`` (decimals=2) or ``₹1,234`` (decimals=0); negatives as ``₹-1,234.50``."""
    return F.concat(F.lit(RUPEE), F.format_number(c.cast("double"), decimals))


def whole_number(c: Column) -> Column:
    """An integer with comma thousands separators (1,234)."""
    return F.format_number(c.cast("long"), 0)
