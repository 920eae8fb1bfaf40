"""Cross-sectional and cross-symbol statistics of monthly returns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltext.functions import kernels
from voltext.operators.graph import connected_components
from voltext.session import reliable_checkpoint


def pearson(x: str, y: str) -> F.Column:
    """Sample Pearson correlation as an aggregate; NULL (not an error) when
    either series is constant or there is a single pair."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _month_number(ym: F.Column) -> F.Column:
    """``yyyy-MM`` as a running month number, for calendar-month frames."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def defined_returns(returns: DataFrame) -> DataFrame:
    """Monthly returns without the undefined (NULL) ones."""
    return returns.filter(F.col("monthly_return").isNotNull())


def monthly_cross_section(returns: DataFrame) -> DataFrame:
    """Per month: symbols with a return, their mean, sample standard deviation
    (NULL for one symbol), minimum and maximum."""
    r = F.col("monthly_return")
    return defined_returns(returns).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("stddev_return"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
    )


def equal_weight_index(returns: DataFrame) -> DataFrame:
    """Equal-weight index: per month the mean return of all symbols and the
    cumulative level, the product of (1 + return) up to that month.

    The per-month table has one row per calendar month, so the running
    product is a window over a calendar-bounded handful of rows.
    """
    monthly = defined_returns(returns).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.avg("monthly_return").alias("index_return")
    )
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year_month", "n_symbols", "index_return", F.product(1 + F.col("index_return")).over(running).alias("index_level")
    )


def beta_to_index(returns: DataFrame, index: DataFrame, min_months: int = 12) -> DataFrame:
    """Each symbol's beta and Pearson correlation to the index over the
    months it has a return: ``symbol, n_months, beta, correlation``.

    The index has one row per calendar month, a size bounded by the
    calendar, so it is broadcast to the returns.
    """
    pairs = defined_returns(returns).join(F.broadcast(index.select("year_month", "index_return")), "year_month")
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.covar_samp("monthly_return", "index_return").alias("cov"),
        F.var_samp("index_return").alias("var_index"),
        F.var_samp("monthly_return").alias("var_symbol"),
        pearson("monthly_return", "index_return").alias("correlation"),
    )
    return stats.filter(
        (F.col("n_months") >= min_months) & (F.col("var_index") != 0) & (F.col("var_symbol") != 0)
    ).select("symbol", "n_months", (F.col("cov") / F.col("var_index")).alias("beta"), "correlation")


def rolling_volatility(returns: DataFrame, months: int = 12) -> DataFrame:
    """Trailing volatility over the ``months`` calendar months ending with
    each month that has a return row (gaps not filled): ``symbol,
    year_month, n_months, volatility``.  A symbol has at most one row per
    calendar month, so each window partition is bounded by the calendar."""
    frame = Window.partitionBy("symbol").orderBy("m").rangeBetween(-(months - 1), 0)
    r = F.col("monthly_return")
    return (
        returns.withColumn("m", _month_number(F.col("year_month")))
        .select(
            "symbol",
            "year_month",
            F.count(F.lit(1)).over(frame).alias("n_months"),
            F.count(r).over(frame).alias("n_defined"),
            F.stddev_samp(r).over(frame).alias("sd"),
        )
        .select(
            "symbol",
            "year_month",
            "n_months",
            F.when((F.col("n_months") >= 2) & (F.col("n_defined") == F.col("n_months")), F.col("sd")).alias(
                "volatility"
            ),
        )
    )


def robust_volatility(returns: DataFrame, min_months: int = 3) -> DataFrame:
    """Volatility after repeatedly removing returns more than three sample
    standard deviations from the mean, all at once per round, while at
    least three returns would remain: ``symbol, n_kept, n_removed,
    volatility``.

    Symbols with fewer than ``min_months`` months or an undefined return are
    skipped.  The trimming runs per symbol in pandas; a symbol has at most
    one return per calendar month, so a group is bounded by the calendar.
    """
    stats = returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.count("monthly_return").alias("_n_defined")
    )
    usable = stats.filter((F.col("_n") >= min_months) & (F.col("_n") == F.col("_n_defined"))).select("symbol")
    rows = returns.join(usable, "symbol", "left_semi").select("symbol", "monthly_return")
    return rows.groupBy("symbol").applyInPandas(
        kernels.trim_outliers, "symbol string, n_kept long, n_removed long, volatility double"
    )


# Symbols per block when correlating every pair; two blocks of return
# series and their pairwise sums must fit comfortably in one task.
PAIR_BLOCK_SIZE = 512


def return_correlation_pairs(
    returns: DataFrame,
    min_months: int = 24,
    threshold: float = 0.8,
    block_size: int = PAIR_BLOCK_SIZE,
) -> DataFrame:
    """Pairs of symbols whose monthly returns correlate at ``threshold`` or
    more over at least ``min_months`` common months: ``symbol_a, symbol_b,
    n_months, correlation`` with ``symbol_a < symbol_b``.

    Every pair is considered.  Symbols are hashed into blocks of about
    ``block_size``; each block is sent to the block pairs it belongs to, and
    one task per block pair computes the six pairwise sums of all its
    symbol pairs with matrix products, keeping pairs whose correlation
    clears the threshold less a small slack.  Those candidates are then
    re-measured exactly with Spark's ``corr`` over their common months.
    """
    defined = defined_returns(returns).select("symbol", "year_month", "monthly_return")
    centered = defined.withColumn(
        "x", F.col("monthly_return") - F.avg("monthly_return").over(Window.partitionBy("symbol"))
    )
    n_symbols = defined.select("symbol").distinct().count()
    n_blocks = max(1, math.ceil(n_symbols / block_size))
    block = F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).cast("int")
    series = reliable_checkpoint(
        centered.select("symbol", _month_number(F.col("year_month")).alias("m"), "x", block.alias("block"))
    )
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    replicated = series.select("*", partner).select(
        "symbol",
        "m",
        "x",
        "block",
        F.least("block", "other").alias("pair_lo"),
        F.greatest("block", "other").alias("pair_hi"),
    )
    slack = 1e-6
    candidates = replicated.groupBy("pair_lo", "pair_hi").applyInPandas(
        kernels.pair_correlations(min_months, threshold - slack),
        "symbol_a string, symbol_b string",
    ).select("symbol_a", "symbol_b")
    a = defined.select(F.col("symbol").alias("symbol_a"), "year_month", F.col("monthly_return").alias("ra"))
    b = defined.select(F.col("symbol").alias("symbol_b"), "year_month", F.col("monthly_return").alias("rb"))
    exact = (
        candidates.join(a, "symbol_a")
        .join(b, ["symbol_b", "year_month"])
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            pearson("ra", "rb").alias("correlation"),
            F.var_samp("ra").alias("va"),
            F.var_samp("rb").alias("vb"),
        )
    )
    return exact.filter(
        (F.col("n_months") >= min_months) & (F.col("va") != 0) & (F.col("vb") != 0) & (F.col("correlation") >= threshold)
    ).select("symbol_a", "symbol_b", "n_months", "correlation")


def connected_groups(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``symbol_a,
    symbol_b`` links: ``symbol, group_id, group_size`` where ``group_id`` is
    the smallest symbol of the component.
    """
    edges = links.select(F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b"))
    labels = connected_components(edges).toDF("symbol", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("symbol", F.col("label").alias("group_id"), "group_size")
