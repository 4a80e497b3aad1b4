"""Tolerant conversions from landed text to typed values.

A value that does not have one of the accepted shapes becomes NULL and the
row stays. Each conversion first checks the whole text against a pattern and
only then casts, so Spark's lenient casts (``'2024'`` as a date, ``'1e3'`` as
a number) cannot let partial matches through. All of it is built-in
expressions and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as they appear in dates like 05-MAR-2024.
MONTH_ABBREVIATIONS = (
    "JAN", "FEB", "MAR", "APR", "MAY", "JUN",
    "JUL", "AUG", "SEP", "OCT", "NOV", "DEC",
)

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"
_MON_DATE = r"^\d{2}-[A-Za-z]{3}-\d{4}$"

_ISO_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_T_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
_US_TS = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"

_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _month_number(abbrev: Column) -> Column:
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(f"{i:02d}")]
    return F.create_map(*pairs)[F.upper(abbrev)]


def parse_date(c: Column) -> Column:
    """Date from ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``dd-MMM-yyyy`` (any case).

    Impossible calendar dates such as 2024-02-30 give NULL.
    """
    iso = F.when(c.rlike(_ISO_DATE), c)
    us = F.when(
        c.rlike(_US_DATE),
        F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2)),
    )
    mon = F.when(
        c.rlike(_MON_DATE),
        F.concat(F.substring(c, 8, 4), F.lit("-"), _month_number(F.substring(c, 4, 3)), F.lit("-"), F.substring(c, 1, 2)),
    )
    return F.coalesce(iso, us, mon).try_cast("date")


def parse_timestamp(c: Column) -> Column:
    """Timestamp without zone from the three export shapes.

    ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` with an optional
    fraction (kept to microseconds), or ``MM/dd/yyyy HH:mm``.
    """
    iso = F.when(c.rlike(_ISO_TS), c)
    iso_t = F.when(c.rlike(_ISO_T_TS), F.regexp_replace(c, "T", " "))
    us = F.when(
        c.rlike(_US_TS),
        F.concat(
            F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2),
            F.lit(" "), F.substring(c, 12, 5), F.lit(":00"),
        ),
    )
    return F.coalesce(iso, iso_t, us).try_cast("timestamp_ntz")


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Plain decimal number rounded half up to ``scale``; NULL when it does not fit.

    Thousands separators, exponents and words are not plain numbers.
    """
    return F.when(c.rlike(_PLAIN_NUMBER), c).try_cast(f"decimal({precision},{scale})")


def parse_whole_number(c: Column) -> Column:
    """Plain number rounded half away from zero to a bigint (2.5 gives 3)."""
    return parse_decimal(c, 38, 0).try_cast("bigint")
