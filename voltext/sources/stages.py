"""Readers for the tab-separated stage files the batch jobs write.

Monthly-return stage lines look like ``X-1-2014-01<TAB>-0.5`` and
volatility stage lines like ``X-1<TAB>0.707106781``.  Each reader has a
quarantine twin that lists the lines it leaves out and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.functions.parsing import (
    MONTH_KEY_PATTERN,
    after_first,
    before_first,
    finite_number,
    stage_number,
)

NO_TAB = "no_tab"
EMPTY_KEY = "empty_key"
EMPTY_SYMBOL = "empty_symbol"
BAD_KEY = "bad_key"
BAD_VALUE = "bad_value"


def classify_return_lines(lines: DataFrame) -> DataFrame:
    """Parse monthly-return stage lines (column ``line``).

    Adds ``symbol``, ``year_month`` (``yyyy-MM``, one-digit months padded),
    ``monthly_return`` and ``reason`` (NULL for a readable line).
    """
    line = F.col("line")
    has_tab = F.instr(line, "\t") > 0
    key = before_first(line, "\t")
    value = stage_number(after_first(line, "\t"))
    symbol = F.regexp_extract(key, MONTH_KEY_PATTERN, 1)
    year = F.regexp_extract(key, MONTH_KEY_PATTERN, 2)
    month_text = F.regexp_extract(key, MONTH_KEY_PATTERN, 3)
    month = F.when(month_text != "", month_text.cast("int"))
    key_ok = (symbol != "") & month.between(1, 12)
    reason = (
        F.when(~has_tab, F.lit(NO_TAB))
        .when(key == "", F.lit(EMPTY_KEY))
        .when(~F.coalesce(key_ok, F.lit(False)), F.lit(BAD_KEY))
        .when(value.isNull(), F.lit(BAD_VALUE))
    )
    return (
        lines.withColumn("reason", reason)
        .withColumn("symbol", symbol)
        .withColumn("year_month", F.concat(year, F.lit("-"), F.lpad(month_text, 2, "0")))
        .withColumn("monthly_return", value)
    )


def read_monthly_returns(lines: DataFrame) -> DataFrame:
    """``symbol, year_month, monthly_return`` for every readable stage line;
    a repeated line gives a repeated row."""
    return (
        classify_return_lines(lines.select("line"))
        .filter(F.col("reason").isNull())
        .select("symbol", "year_month", "monthly_return")
    )


def return_line_quarantine(lines: DataFrame) -> DataFrame:
    """Unreadable monthly-return stage lines: ``file_path, line_no, line, reason``."""
    return (
        classify_return_lines(lines.select("file_path", "line_no", "line"))
        .filter(F.col("reason").isNotNull())
        .select("file_path", "line_no", "line", "reason")
    )


def classify_volatility_lines(lines: DataFrame) -> DataFrame:
    """Parse volatility stage lines: adds ``symbol``, ``volatility`` and
    ``reason`` (NULL for a usable line).  Only a tab separates; a space does
    not."""
    line = F.col("line")
    has_tab = F.instr(line, "\t") > 0
    symbol = before_first(line, "\t")
    value = finite_number(after_first(line, "\t"))
    reason = (
        F.when(~has_tab, F.lit(NO_TAB))
        .when(symbol == "", F.lit(EMPTY_SYMBOL))
        .when(value.isNull(), F.lit(BAD_VALUE))
    )
    return lines.withColumn("reason", reason).withColumn("symbol", symbol).withColumn("volatility", value)


def read_volatility(lines: DataFrame) -> DataFrame:
    """``symbol, volatility`` for every usable volatility stage line; symbols
    are kept exactly as written and may repeat."""
    return (
        classify_volatility_lines(lines.select("line"))
        .filter(F.col("reason").isNull())
        .select("symbol", "volatility")
    )


def volatility_line_quarantine(lines: DataFrame) -> DataFrame:
    """Skipped or malformed volatility stage lines: ``file_path, line_no, line, reason``."""
    return (
        classify_volatility_lines(lines.select("file_path", "line_no", "line"))
        .filter(F.col("reason").isNotNull())
        .select("file_path", "line_no", "line", "reason")
    )


def skipped_volatility_count(lines: DataFrame) -> DataFrame:
    """One row: ``n_skipped``, the lines whose value is not a finite number."""
    return (
        classify_volatility_lines(lines.select("line"))
        .agg(F.count(F.when(F.col("reason") == BAD_VALUE, 1)).alias("n_skipped"))
    )
