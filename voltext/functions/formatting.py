"""Rounding and text formats shared by the stage files and the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of every stored or reported volatility.
VOLATILITY_DECIMALS = 9

# Lines of the extremes report: a spacer (three spaces, a tab, six spaces) and
# the two section headings, each heading followed by a tab.
REPORT_SPACER = "   \t      "
LOWEST_HEADING = "--== Lowest volatility stocks ==--\t"
HIGHEST_HEADING = "--== Highest volatility stocks ==--\t"


def round_volatility(col: Column) -> Column:
    """Round half-to-even to nine decimals (0.0009765625 -> 0.000976562)."""
    return F.bround(col, VOLATILITY_DECIMALS)


def nine_decimals(col: Column) -> Column:
    """Fixed nine-decimal text with '.' as decimal point and no grouping,
    rounded half-to-even (``12`` -> ``12.000000000``)."""
    return F.call_function("format_number", round_volatility(col), F.lit("0.000000000"))


def double_text(col: Column) -> Column:
    """Decimal text that reads back as the same double (``0.1``, ``1.0E-4``,
    ``NaN``)."""
    return col.cast("string")
