"""Data-quality views of the price files: what each file holds, which days
are reported twice, which lines arrived late and which months are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltext.operators.returns import year_month
from voltext.sources.lines import distinct_lines
from voltext.sources.prices import classify_price_lines, valid_price_lines


def _month_index(date_col: F.Column) -> F.Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def symbol_coverage(endpoints: DataFrame) -> DataFrame:
    """Per symbol: first and last trade date, trading days, months with a
    price and months missing strictly inside the history.  Built from
    ``month_endpoints`` so it reads one row per symbol-month."""
    agg = endpoints.groupBy("symbol").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_days").cast("bigint").alias("n_days"),
        F.count(F.lit(1)).alias("n_months"),
    )
    span = _month_index(F.col("last_date")) - _month_index(F.col("first_date")) + 1
    return agg.select(
        "symbol",
        "first_date",
        "last_date",
        "n_days",
        "n_months",
        (span - F.col("n_months")).cast("bigint").alias("missing_months"),
    )


def missing_months(endpoints: DataFrame) -> DataFrame:
    """Calendar months without a price strictly inside each symbol's history:
    ``symbol, year_month``.

    Each month is paired with the symbol's next month that has a price and
    the months between them are generated.  A symbol has at most one row
    per calendar month, so its window partition is bounded by the calendar.
    """
    month = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    nxt = F.lead("month").over(Window.partitionBy("symbol").orderBy("month"))
    gaps = (
        endpoints.select("symbol", month.alias("month"))
        .withColumn("next_month", nxt)
        .filter(F.col("next_month") > F.add_months(F.col("month"), 1))
    )
    missing = F.explode(
        F.sequence(F.add_months(F.col("month"), 1), F.add_months(F.col("next_month"), -1), F.expr("interval 1 month"))
    )
    return gaps.select("symbol", missing.alias("m")).select("symbol", year_month(F.col("m")).alias("year_month"))


def price_file_summary(lines: DataFrame) -> DataFrame:
    """Per price file: its distinct lines split into ignored (no hyphen),
    malformed and valid, and the date range of its valid lines."""
    classified = classify_price_lines(distinct_lines(lines.select("file_name", "line_no", "line")))
    valid = F.col("is_data") & F.col("reason").isNull()
    return classified.groupBy("file_name").agg(
        F.first("symbol").alias("symbol"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("is_data"), 1)).alias("ignored_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("malformed_lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.min(F.when(valid, F.col("trade_date"))).alias("first_date"),
        F.max(F.when(valid, F.col("trade_date"))).alias("last_date"),
    )


def duplicate_price_dates(lines: DataFrame) -> DataFrame:
    """Symbol-days backed by more than one distinct line, with how many
    different prices they report: ``symbol, trade_date, n_lines, n_prices,
    min_price, max_price``."""
    valid = valid_price_lines(distinct_lines(lines.select("file_name", "line_no", "line")))
    return (
        valid.groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("adj_close").alias("n_prices"),
            F.min("adj_close").alias("min_price"),
            F.max("adj_close").alias("max_price"),
        )
        .filter(F.col("n_lines") > 1)
    )


def late_price_lines(lines: DataFrame) -> DataFrame:
    """Valid lines that arrived after a later trading day of the same symbol
    had already arrived, with the lag in days.

    For every arrival instant the latest trade date received strictly
    earlier is a running maximum.  It is computed in two levels so no
    window holds a symbol's whole history line by line: a per-day running
    maximum over one row per symbol and arrival day (bounded by the
    calendar), and within each day over that day's arrival instants.
    """
    valid = valid_price_lines(
        distinct_lines(lines.select("file_name", "line_no", "line", "received_at").filter(F.col("received_at").isNotNull()))
    )
    instants = valid.groupBy("symbol", "received_at").agg(F.max("trade_date").alias("instant_max"))
    instants = instants.withColumn("arrival_day", F.to_date("received_at"))
    days = instants.groupBy("symbol", "arrival_day").agg(F.max("instant_max").alias("day_max"))
    before_day = days.withColumn(
        "before_day",
        F.max("day_max").over(
            Window.partitionBy("symbol").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("symbol", "arrival_day", "before_day")
    within_day = instants.withColumn(
        "earlier_today",
        F.max("instant_max").over(
            Window.partitionBy("symbol", "arrival_day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    prior = within_day.join(before_day, ["symbol", "arrival_day"]).select(
        "symbol",
        "received_at",
        F.greatest(F.col("before_day"), F.col("earlier_today")).alias("prior_max"),
    )
    return (
        valid.join(prior, ["symbol", "received_at"])
        .filter(F.col("prior_max") > F.col("trade_date"))
        .select(
            "file_name",
            "line_no",
            "symbol",
            "trade_date",
            "received_at",
            F.datediff(F.col("prior_max"), F.col("trade_date")).cast("bigint").alias("lag_days"),
        )
    )
