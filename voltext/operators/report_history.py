"""The volatility report as monthly runs would have given it.

A run on the first of a month knows the price lines that had arrived by then.
Its report is never recomputed from the lines: each symbol-month keeps the few
versions of its endpoints that some run saw, and every run reads the version
that was current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltext.functions.formatting import round_volatility
from voltext.operators.ranking import DEFAULT_K, HIGHEST, LOWEST
from voltext.operators.returns import is_eligible, sample_volatility, simple_return
from voltext.session import reliable_checkpoint

_DAY_MICROS = 86_400_000_000


def first_run(received_at: Column) -> Column:
    """Date of the first run at or after an arrival: 00:00 UTC on the first of
    a month, whatever the session's time zone."""
    day_before = F.date_from_unix_date(F.floor((F.unix_micros(received_at) - 1) / F.lit(_DAY_MICROS)).cast("int"))
    return F.add_months(F.trunc(day_before, "month"), 1)


def arrived_endpoints(valid_lines: DataFrame) -> DataFrame:
    """Per symbol, month and run the first and last price among the lines new
    to that run: ``symbol, month, run_date, first, last``.

    Of the lines of a day the last to arrive counts, then the larger price; a
    missing arrival time is the oldest, and its ``run_date`` is NULL.  Both ends
    are plain minima and maxima, so versions merge in any order.
    """
    arrival = F.unix_micros("received_at")
    newest_first = F.coalesce(-arrival, F.lit(2**63 - 1))
    first = F.struct("trade_date", newest_first.alias("age"), (-F.col("adj_close")).alias("falling"), F.col("adj_close").alias("close"))
    last = F.struct("trade_date", arrival.alias("arrival"), F.col("adj_close").alias("close"))
    return valid_lines.groupBy(
        "symbol", F.trunc("trade_date", "month").alias("month"), first_run(F.col("received_at")).alias("run_date")
    ).agg(F.min(first).alias("first"), F.max(last).alias("last"))


def volatility_by_run(arrived: DataFrame) -> DataFrame:
    """Every symbol's standing in every run that knows it: ``run_date, symbol,
    volatility, changed_months``.

    ``volatility`` is rounded, and NULL where the symbol isn't eligible.
    ``changed_months`` counts the months whose first or last price is new or
    differs from the run before.  One shuffle by symbol serves all steps; a
    symbol has at most one row for each month and run, a number that the
    calendar bounds.
    """
    bounds = arrived.agg(F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"))
    known = (
        arrived.join(F.broadcast(bounds.where("first_run IS NOT NULL")))
        .withColumn("run_date", F.coalesce("run_date", "first_run"))
        .repartition("symbol")
        .groupBy("symbol", "month", "run_date", "last_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    by_run = Window.partitionBy("symbol", "month").orderBy("run_date")
    closes = known.select(
        "symbol", "month", "run_date", "last_run",
        F.struct(F.min("first").over(by_run)["close"].alias("first"), F.max("last").over(by_run)["close"].alias("last")).alias("closes"),
    )
    versions = closes.withColumn("before", F.lag("closes").over(by_run)).where("before IS NULL OR before <> closes")
    until = F.coalesce(F.add_months(F.lead("run_date").over(by_run), -1), F.col("last_run"))
    seen = versions.select("symbol", "month", "closes", F.col("run_date").alias("since"), until.alias("until")).select(
        "symbol",
        "since",
        simple_return(F.col("closes.first"), F.col("closes.last")).alias("monthly_return"),
        F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("run_date"),
    )
    complete = F.count("monthly_return") == F.count(F.lit(1))
    standing = seen.groupBy("symbol", "run_date").agg(
        F.when(complete, sample_volatility(F.col("monthly_return"))).alias("exact"),
        F.count_if(F.col("since") == F.col("run_date")).alias("changed_months"),
    )
    volatility = F.when(is_eligible(F.col("exact")), round_volatility(F.col("exact")))
    return standing.select("run_date", "symbol", volatility.alias("volatility"), "changed_months")


def report_sections(standing: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The report of every run: ``run_date, symbol, section``, at most 2k rows
    a run.  Spark cuts each run to k rows in every task before the shuffle."""
    eligible = standing.where("volatility IS NOT NULL").select("run_date", "symbol", "volatility")

    def end(section: str, *order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("run_date").orderBy(*order))
        return eligible.withColumn("place", place).where(F.col("place") <= k).select("run_date", "symbol", F.lit(section).alias("section"))

    low = end(LOWEST, F.col("volatility"), F.col("symbol"))
    high = end(HIGHEST, F.col("volatility").desc(), F.col("symbol").desc())
    # A symbol at both ends of a short ranking belongs to the lowest.
    return low.unionByName(high.join(low, ["run_date", "symbol"], "left_anti"))


def report_changes(valid_lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Symbols that entered, left or changed their section of the report, for
    every monthly run: ``run_date, symbol, old_section, new_section, pos,
    volatility, changed_months``.

    ``valid_lines`` has ``symbol, trade_date, adj_close, received_at``.  A NULL
    section means outside the report.  With ``changed_months`` 0 only the
    prices of other symbols moved this one.  Without arrival times there are
    no runs.
    """
    standing = reliable_checkpoint(volatility_by_run(reliable_checkpoint(arrived_endpoints(valid_lines))))
    sections = reliable_checkpoint(report_sections(standing, k))
    before = sections.select(F.add_months("run_date", 1).alias("run_date"), "symbol", F.col("section").alias("old_section"))
    moved = (
        sections.withColumnRenamed("section", "new_section")
        .join(before, ["run_date", "symbol"], "full")
        .where(~F.col("old_section").eqNullSafe(F.col("new_section")))
    )
    # At most 4k rows a run, so all that follows joins a small side.  The run
    # after the last has no standing and falls away here.
    changes = reliable_checkpoint(standing.join(F.broadcast(moved), ["run_date", "symbol"]))
    mine = changes.where("volatility IS NOT NULL").select("run_date", F.col("symbol").alias("moved"), F.struct("volatility", "symbol").alias("key"))
    positions = (
        standing.where("volatility IS NOT NULL")
        .join(F.broadcast(mine), "run_date")
        .where(F.struct("volatility", "symbol") <= F.col("key"))
        .groupBy("run_date", F.col("moved").alias("symbol"))
        .agg(F.count(F.lit(1)).alias("pos"))
    )
    return changes.join(positions, ["run_date", "symbol"], "left").select(
        "run_date", "symbol", "old_section", "new_section", "pos", "volatility", "changed_months"
    )
