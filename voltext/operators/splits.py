"""Share splits that a vendor left out of its adjusted prices, and the largest
fall of a price from its peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_splits(prices: DataFrame, events: DataFrame) -> DataFrame:
    """The splits that the prices still show as a jump: ``symbol, ex_date,
    price_factor``.

    The latest record of a symbol and day counts.  A split is missing if the
    price moved, from the last day before it to the first day after, by more
    than the square root of its factor in the factor's direction.
    """
    latest = events.groupBy("symbol", "ex_date").agg(F.max_by("price_factor", "event_id").alias("price_factor"))
    before = F.col("trade_date") < F.col("ex_date")
    # A symbol has few splits, so the join gives a few rows per price.
    around = (
        latest.join(prices.filter("adj_close > 0"), "symbol")
        .groupBy("symbol", "ex_date", "price_factor")
        .agg(
            F.max(F.when(before, F.struct("trade_date", "adj_close")))["adj_close"].alias("old"),
            F.min(F.when(~before, F.struct("trade_date", "adj_close")))["adj_close"].alias("new"),
        )
    )
    jump, factor = F.col("new") / F.col("old"), F.col("price_factor")
    missing = ((factor > 1) & (jump > F.sqrt(factor))) | ((factor > 0) & (factor < 1) & (jump < F.sqrt(factor)))
    return around.filter(missing).select("symbol", "ex_date", "price_factor")


def split_adjusted(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Prices with the missing splits worked in: ``symbol, trade_date,
    adj_close, factor``.  Prices before a missing split are multiplied by its
    factor, so a symbol's latest price never changes."""
    splits = (
        missing_splits(prices, events)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct("ex_date", "price_factor"))).alias("splits"))
    )
    later = F.filter("splits", lambda split: split["ex_date"] > F.col("trade_date"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, split: product * split["price_factor"])
    return (
        prices.join(splits, "symbol", "left")
        .withColumn("factor", F.coalesce(factor, F.lit(1.0)))
        .select("symbol", "trade_date", (F.col("adj_close") * F.col("factor")).alias("adj_close"), "factor")
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Per symbol its largest fall from an earlier peak: ``symbol,
    max_drawdown, peak_date, trough_date, recovery_date``.

    Falls equal at nine decimals are ties, and the earliest counts.  The dates
    are NULL for a price that never fell, ``recovery_date`` also while the peak
    has not been reached again.  One shuffle on the symbol serves every step;
    a symbol has at most one row per trading day.
    """
    symbol = Window.partitionBy("symbol")
    so_far = symbol.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falls = (
        prices.filter("adj_close > 0")
        .withColumn("peak", F.max(F.struct("adj_close", "trade_date")).over(so_far))
        .withColumn("fall", 1 - F.col("adj_close") / F.col("peak.adj_close"))
        .withColumn("deepest", F.min(F.struct(-F.round("fall", 9), "trade_date", "peak")).over(symbol))
    )
    trough, peak = F.col("deepest.trade_date"), F.col("deepest.peak")
    recovered = (F.col("trade_date") > trough) & (F.col("adj_close") >= peak["adj_close"])
    fell = F.round("max_drawdown", 9) > 0
    return (
        falls.groupBy("symbol", "deepest")
        .agg(F.max("fall").alias("max_drawdown"), F.min(F.when(recovered, F.col("trade_date"))).alias("recovery_date"))
        .select(
            "symbol",
            "max_drawdown",
            F.when(fell, peak["trade_date"]).alias("peak_date"),
            F.when(fell, trough).alias("trough_date"),
            F.when(fell, F.col("recovery_date")).alias("recovery_date"),
        )
    )
