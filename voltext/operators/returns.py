"""Monthly returns and their volatility.

The chain is ``prices -> month_endpoints -> monthly_returns -> return_stats
-> eligible_volatility``.  Each step is one grouped aggregation whose
partial (map-side) step shrinks the data before it is shuffled, so a symbol
or month holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltext.functions.formatting import round_volatility

UNDEFINED_RETURN = "undefined_return"
ONE_MONTH = "one_month"
ZERO_VOLATILITY = "zero_volatility"
NON_FINITE_VOLATILITY = "non_finite_volatility"


def year_month(date_col: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(date_col, "yyyy-MM")


def month_endpoints(prices: DataFrame) -> DataFrame:
    """First and last observed trading day of every symbol-month.

    ``prices`` has one row per ``symbol, trade_date``.  Returns ``symbol,
    year_month, first_date, last_date, first_close, last_close, n_days``.
    Grouping on the month's first day (a fixed-width date) keeps the hash
    aggregate on the fast path; ``min_by``/``max_by`` merge map-side.
    """
    return (
        prices.groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.min_by("adj_close", "trade_date").alias("first_close"),
            F.max_by("adj_close", "trade_date").alias("last_close"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .select(
            "symbol",
            year_month(F.col("month_start")).alias("year_month"),
            "first_date",
            "last_date",
            "first_close",
            "last_close",
            "n_days",
        )
    )


def simple_return(first: Column, last: Column) -> Column:
    """``(last - first) / first``; NULL when ``first`` is zero."""
    return F.try_divide(last - first, first)


def monthly_returns(endpoints: DataFrame) -> DataFrame:
    """Return of each symbol within each month, from its first to its last
    observed price: ``symbol, year_month, monthly_return``.  No previous-month
    price and no gap filling; a one-day month returns 0."""
    return endpoints.select(
        "symbol",
        "year_month",
        simple_return(F.col("first_close"), F.col("last_close")).alias("monthly_return"),
    )


def sample_volatility(value: Column) -> Column:
    """Sample standard deviation as an aggregate.

    Exactly 0 when all values are equal (a two-pass formula can leave a
    rounding residue there), NULL for a single value.
    """
    return F.when(F.min(value) == F.max(value), F.when(F.count(value) > 1, F.lit(0.0))).otherwise(
        F.stddev_samp(value)
    )


def return_stats(returns: DataFrame) -> DataFrame:
    """Per symbol: ``n_months`` (NULL returns included), ``mean_return`` and
    ``volatility`` (sample standard deviation, unrounded).  Mean and
    volatility are NULL when any return is NULL; volatility also when there
    is a single month."""
    complete = F.count("monthly_return") == F.count(F.lit(1))
    return returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.when(complete, F.avg("monthly_return")).alias("mean_return"),
        F.when(complete, sample_volatility(F.col("monthly_return"))).alias("volatility"),
    )


def is_eligible(volatility: Column) -> Column:
    """A volatility qualifies for the ranking when it is a number above 0
    (tested before rounding)."""
    return volatility.isNotNull() & ~F.isnan(volatility) & (volatility > 0)


def eligible_volatility(stats: DataFrame) -> DataFrame:
    """Symbols with positive volatility, rounded half-to-even to nine
    decimals: ``symbol, volatility``.  A kept symbol can show 0.0."""
    return stats.filter(is_eligible(F.col("volatility"))).select(
        "symbol", round_volatility(F.col("volatility")).alias("volatility")
    )


def count_symbols(eligible: DataFrame) -> DataFrame:
    """One row, ``n``: the number of eligible symbols (0 when none)."""
    return eligible.agg(F.count(F.lit(1)).alias("n"))


def ineligible_symbols(stats: DataFrame) -> DataFrame:
    """Symbols left out of the ranking, with the first reason that applies:
    an undefined return (a month starting at price 0), a single month, or
    zero volatility.  ``symbol, n_months, reason``."""
    vol = F.col("volatility")
    reason = (
        F.when(F.col("mean_return").isNull(), F.lit(UNDEFINED_RETURN))
        .when(F.col("n_months") == 1, F.lit(ONE_MONTH))
        .when(vol == 0, F.lit(ZERO_VOLATILITY))
        .otherwise(F.lit(NON_FINITE_VOLATILITY))
    )
    return stats.filter(~F.coalesce(is_eligible(vol), F.lit(False))).select("symbol", "n_months", reason.alias("reason"))


def returns_from_prices(prices: DataFrame) -> DataFrame:
    """``monthly_returns(month_endpoints(prices))``."""
    return monthly_returns(month_endpoints(prices))


def volatility_from_prices(prices: DataFrame) -> DataFrame:
    """Eligible symbols and rounded volatility straight from daily prices."""
    return eligible_volatility(return_stats(returns_from_prices(prices)))


def stage_volatility(returns: DataFrame) -> DataFrame:
    """Volatility of stored monthly returns, where every row is one
    observation and non-finite values make a symbol ineligible.

    Returns ``symbol, volatility`` rounded to nine decimals for symbols
    with at least two observations, all finite, and positive volatility.
    """
    r = F.col("monthly_return")
    finite = ~F.isnan(r) & (F.abs(r) < F.lit(float("inf")))
    stats = returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(finite).alias("all_finite"),
        sample_volatility(F.when(finite, r)).alias("volatility"),
    )
    return stats.filter((F.col("n") >= 2) & F.col("all_finite") & is_eligible(F.col("volatility"))).select(
        "symbol", round_volatility(F.col("volatility")).alias("volatility")
    )


def yearly_volatility(returns: DataFrame) -> DataFrame:
    """Volatility of each symbol's monthly returns within each calendar year:
    ``symbol, year, n_months, volatility`` (unrounded, zero kept) for years
    with at least two months and no NULL return."""
    year = F.substring("year_month", 1, 4).cast("int")
    return (
        returns.groupBy("symbol", year.alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            (F.count("monthly_return") == F.count(F.lit(1))).alias("complete"),
            sample_volatility(F.col("monthly_return")).alias("volatility"),
        )
        .filter((F.col("n_months") >= 2) & F.col("complete"))
        .select("symbol", "year", "n_months", "volatility")
    )
