"""Evidence behind the volatility report: which months make a symbol volatile,
and which lines of the price files say so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltext.operators.returns import simple_return


def volatility_shares(endpoints: DataFrame, reported: DataFrame) -> DataFrame:
    """The months of the reported symbols with ``section``, ``monthly_return``
    and ``share``: the squared distance of the month's return from the symbol's
    mean, as a part of the sum over all its months.

    ``reported`` has a few rows with ``section, symbol``, as the volatility
    report does.
    """
    of_symbol = Window.partitionBy("symbol")
    months = endpoints.join(F.broadcast(reported.select("section", "symbol")), "symbol").withColumn(
        "monthly_return", simple_return(F.col("first_close"), F.col("last_close"))
    )
    distance = F.col("monthly_return") - F.avg("monthly_return").over(of_symbol)
    return (
        months.withColumn("_square", distance * distance)
        .withColumn("share", F.round(F.try_divide("_square", F.sum("_square").over(of_symbol)), 6))
        .drop("_square")
    )


def report_evidence(endpoints: DataFrame, reported: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """One row per reported symbol and month: ``symbol, year_month, section,
    monthly_return, share`` and the file lines that give the month's first and
    last price.

    Several lines can report the price that counts for a day.  The one in the
    smallest file name is named, then the smallest line number.  ``valid_lines``
    has ``file_name, line_no, symbol, trade_date, adj_close``.
    """
    months = volatility_shares(endpoints, reported)
    end = lambda which: F.struct(
        F.lit(which).alias("which"), F.col(f"{which}_date").alias("trade_date"), F.col(f"{which}_close").alias("adj_close")
    )
    ends = months.select("*", F.inline(F.array(end("first"), end("last"))))
    # Only the lines of a few symbols are left before the join on day and price shuffles them.
    lines = valid_lines.join(F.broadcast(reported.select("symbol")), "symbol", "left_semi")
    sources = lines.groupBy("symbol", "trade_date", "adj_close").agg(F.min(F.struct("file_name", "line_no")).alias("source"))
    line_of = lambda which, field: F.max(F.when(F.col("which") == which, F.col("source")[field]))
    return (
        ends.join(sources, ["symbol", "trade_date", "adj_close"])
        .groupBy("symbol", "year_month", "section", "monthly_return", "share")
        .agg(
            line_of("first", "file_name").alias("first_file"),
            line_of("first", "line_no").alias("first_line_no"),
            line_of("last", "file_name").alias("last_file"),
            line_of("last", "line_no").alias("last_line_no"),
        )
    )
