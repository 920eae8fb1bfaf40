"""Column expressions that turn raw text lines into typed values.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so parsing runs inside whole-stage code generation and
never leaves the JVM.  The rules are strict on purpose: a value that does not
look exactly like a date or a number becomes NULL, and the caller decides
whether that NULL means "skip" or "quarantine".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written in plain or exponent form: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The three non-finite spellings a Java program prints for doubles.
NON_FINITE_SPELLINGS = ("NaN", "Infinity", "-Infinity")

# A calendar date as year-month-day: four-digit year, one- or two-digit month
# and day.  Whether the day exists in that month is checked separately.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A stage key: a non-empty symbol (which may itself contain hyphens) followed
# by '-YYYY-M' or '-YYYY-MM'.  The greedy symbol group leaves exactly the last
# two parts to year and month.
MONTH_KEY_PATTERN = r"(?s)^(.+)-([0-9]{4})-([0-9]{1,2})\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing ASCII whitespace (space, tab, LF, CR, FF, VT)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def symbol_from_file_name(file_name: Column) -> Column:
    """The symbol of a price file: its name up to the first case-sensitive
    ``.csv``, or the whole name when there is none (``A.csv.gz`` -> ``A``,
    ``A.CSV`` -> ``A.CSV``)."""
    return F.substring_index(file_name, ".csv", 1)


def before_first(col: Column, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when ``sep`` is absent)."""
    return F.substring_index(col, sep, 1)


def after_last(col: Column, sep: str) -> Column:
    """Text after the last ``sep`` (the whole text when ``sep`` is absent)."""
    return F.substring_index(col, sep, -1)


def after_first(col: Column, sep: str) -> Column:
    """Text after the first ``sep``; NULL when ``sep`` is absent."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, col.substr(pos + F.lit(len(sep)), F.lit(2147483647)))


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` text into a DATE; NULL unless the text has that exact
    shape and names a real calendar day (``2014-02-30`` and ``2014-12`` fail)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def plain_number(text: Column) -> Column:
    """Parse text that is already trimmed as a double in plain or exponent
    form; NULL for anything else.  May be infinite on overflow."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite_number(text: Column) -> Column:
    """Parse trimmed text as a finite double in plain or exponent form; NULL
    otherwise (including ``NaN``, ``Infinity``, ``n/a`` and overflow)."""
    value = plain_number(strip_ws(text))
    return F.when(is_finite(value), value)


def stage_number(text: Column) -> Column:
    """Parse trimmed text as a double the way a stage file stores it: a
    number in plain or exponent form, or exactly ``NaN``, ``Infinity`` or
    ``-Infinity``.  NULL for anything else."""
    t = strip_ws(text)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t == "NaN", F.lit(float("nan")))
        .when(t == "Infinity", F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
    )


def is_finite(col: Column) -> Column:
    """True for a finite double, False for NaN or an infinity (NULL stays NULL)."""
    return ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))
