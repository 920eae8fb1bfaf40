"""Walk-forward test of the volatility ranking: choose symbols by one year's
volatility and hold them through the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltext.functions.formatting import round_volatility
from voltext.operators.ranking import DEFAULT_K, HIGHEST, LOWEST


def yearly_choices(yearly: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Both ends of every year's volatility ranking: ``section, year, symbol``.

    With fewer than 2k symbols the highest end is what the lowest leaves over.
    The two rank filters let Spark limit each year's rows per partition before
    the shuffle.
    """
    ranked = yearly.where("volatility > 0").select("year", "symbol", round_volatility(F.col("volatility")).alias("volatility"))
    of_year = Window.partitionBy("year")
    rank = lambda *order: F.row_number().over(of_year.orderBy(*order))
    lowest = ranked.withColumn("rank", rank("volatility", "symbol")).where(F.col("rank") <= k)
    highest = ranked.withColumn("rank", rank(F.desc("volatility"), F.desc("symbol"))).where(F.col("rank") <= k)
    # One row per year, so the count is small beside any ranking.
    sizes = ranked.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    highest = highest.join(F.broadcast(sizes), "year").where(F.col("rank") <= F.col("n") - k)
    return lowest.select(F.lit(LOWEST).alias("section"), "year", "symbol").unionByName(
        highest.select(F.lit(HIGHEST).alias("section"), "year", "symbol")
    )


def volatility_backtest(returns: DataFrame, yearly: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Monthly returns of each year's least and most volatile symbols in the
    year after: ``section, year_month, n_held, portfolio_return, level``.

    A choice rests on its own year only.  A held symbol without a return in a
    month is left out of that month.  ``level`` is the product of all
    portfolio returns of the section so far, each plus one.
    """
    # At most 2k symbols a year are held, however many are ranked.
    held = yearly_choices(yearly, k).select("section", (F.col("year") + 1).alias("year"), "symbol")
    year = F.substring("year_month", 1, 4).cast("int").alias("year")
    defined = returns.where("monthly_return is not null").select("symbol", year, "year_month", "monthly_return")
    monthly = (
        defined.join(F.broadcast(held), ["symbol", "year"])
        .groupBy("section", "year_month")
        .agg(F.count(F.lit(1)).alias("n_held"), F.avg("monthly_return").alias("portfolio_return"))
    )
    so_far = Window.partitionBy("section").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("level", F.product(1 + F.col("portfolio_return")).over(so_far))
