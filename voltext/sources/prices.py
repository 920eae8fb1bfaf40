"""Daily prices from per-symbol price files.

A price file holds lines such as ``2021-03-04,20.1,20.9,19.8,20.5,1200,20.4``
or ``2021-03-04,20.4``.  The symbol comes from the file name, the trade date
is the text before the first comma and the adjusted close the text after the
last comma.  Lines without a hyphen (headers, blank lines, slash-dated lines)
are not data and are ignored.  A data line is *valid* when it has a comma, a
real ``yyyy-M-d`` date and a finite price; otherwise it is *malformed* and
goes to the quarantine with the first check it failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.functions.parsing import (
    after_last,
    before_first,
    is_finite,
    plain_number,
    strict_date,
    strip_ws,
    symbol_from_file_name,
)

# Reasons a data line is quarantined, in the order they are checked.
NO_COMMA = "no_comma"
BAD_DATE = "bad_date"
BAD_PRICE = "bad_price"


def classify_price_lines(lines: DataFrame) -> DataFrame:
    """Parse every line of ``lines`` (``file_name, line, ...``).

    Adds ``symbol``, ``is_data``, ``trade_date``, ``adj_close`` and
    ``reason``: NULL for a valid data line, the failed check for a malformed
    one, and NULL (with ``is_data`` false) for an ignored line.  All other
    columns pass through.

    Each parsed value is computed once into its own column and the checks
    refer to those columns, so the regular expressions and casts run once
    per line rather than once per branch that mentions them.
    """
    line = F.col("line")
    fields = lines.withColumn("_date_text", before_first(line, ",")).withColumn(
        "_price_text", strip_ws(after_last(line, ","))
    )
    numbers = fields.withColumn("_date", strict_date(F.col("_date_text"))).withColumn(
        "_number", plain_number(F.col("_price_text"))
    )
    parsed = numbers.withColumn("_price", F.when(is_finite(F.col("_number")), F.col("_number")))
    is_data = F.instr(line, "-") > 0
    has_comma = F.instr(line, ",") > 0
    flagged = parsed.withColumn("is_data", is_data).withColumn("_has_comma", has_comma)
    is_data, has_comma = F.col("is_data"), F.col("_has_comma")
    trade_date, price = F.col("_date"), F.col("_price")
    reason = (
        F.when(~is_data, F.lit(None))
        .when(~has_comma, F.lit(NO_COMMA))
        .when(trade_date.isNull(), F.lit(BAD_DATE))
        .when(price.isNull(), F.lit(BAD_PRICE))
    )
    return (
        flagged.withColumn("symbol", symbol_from_file_name(F.col("file_name")))
        .withColumn("trade_date", F.when(is_data & has_comma, trade_date))
        .withColumn("adj_close", F.when(is_data & has_comma & trade_date.isNotNull(), price))
        .withColumn("reason", reason.cast("string"))
        .drop("_date_text", "_price_text", "_date", "_number", "_price", "_has_comma")
    )


def valid_price_lines(lines: DataFrame) -> DataFrame:
    """Valid data lines only, with ``symbol, trade_date, adj_close`` and the
    input columns."""
    return classify_price_lines(lines).filter(F.col("is_data") & F.col("reason").isNull()).drop("is_data", "reason")


def read_prices(lines: DataFrame) -> DataFrame:
    """One row per symbol and trade date: ``symbol, trade_date, adj_close``.

    When several valid lines report the same day (copies, corrections, a
    second file of the same symbol) the largest price wins, which makes the
    result independent of line order.  Copies of a line need no removal:
    the maximum is the same with or without them, so no extra shuffle is
    spent on it.

    Only the cheap checks (a hyphen and a comma) filter before the
    aggregate.  A line with a bad date or price has a NULL ``adj_close``,
    which the maximum ignores, so a day without any valid line comes out
    NULL and is dropped afterwards.  Filtering on the parsed values first
    would make Catalyst copy the whole parse into the pushed-down filter.
    """
    classified = classify_price_lines(lines.select("file_name", "line"))
    return (
        classified.filter(F.col("is_data") & (F.instr(F.col("line"), ",") > 0))
        .groupBy("symbol", "trade_date")
        .agg(F.max("adj_close").alias("adj_close"))
        .filter(F.col("adj_close").isNotNull())
    )


def price_line_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines with the failed check: ``file_name, line_no,
    symbol, line, reason``.

    Every line given is one row, also when its text repeats: raw files have no
    line numbers to tell copies by.  Where a table may hold copies of a line,
    remove them first with ``distinct_lines``."""
    return (
        classify_price_lines(lines.select("file_name", "line_no", "line"))
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "symbol", "line", "reason")
    )
