"""Text cleaning used when landed fields become raw columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the landing format reads as SQL NULL. Matching is exact and
# case-sensitive, so "Null" or "N/A" stay data.
NULL_TOKENS = ("NULL", "null", "")

# White space removed from both ends of a landed field: space, tab, line
# feed, carriage return, form feed and vertical tab.
EDGE_WHITESPACE = " \t\n\r\f\u000b"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(EDGE_WHITESPACE))


def null_if_token(c: Column) -> Column:
    """NULL when the text is one of the landing format's null tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def landed_text(c: Column) -> Column:
    """A landed field as the loader stores it: stripped, null tokens made NULL."""
    return null_if_token(strip_whitespace(c))
