"""Tokenizing and normalizing text inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.  Vertical tab,
# no-break space and every other character belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(col: Column) -> Column:
    """Array of the whitespace-separated tokens of a text, in order; an empty
    array for an empty or blank text and NULL for a NULL text."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def fold_case(col: Column) -> Column:
    """Unicode default lower-case mapping without context rules.

    Spark's ``lower`` applies the final-sigma rule, turning a word-final
    capital sigma into the final form; mapping capital sigma to the plain
    small sigma first keeps the context-free mapping.
    """
    return F.lower(F.translate(col, "Σ", "σ"))
