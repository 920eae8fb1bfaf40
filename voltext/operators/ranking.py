"""Ranking eligible symbols by volatility and selecting both ends.

The ranking key is the rounded volatility (``order='numeric'``) or its
nine-decimal text compared character by character (``order='text'``, where
``12.000000000`` sorts before ``2.000000000``).  Ties are broken by symbol in
code-point order, so every position is distinct.

Selecting the ends never sorts the whole table into one task: ``lowest_k``
and ``highest_k`` plan as a per-partition top-k followed by a merge of k rows
per partition, and the full numbering (``number_rows``) range-partitions the
rows, numbers each partition in parallel and adds the sizes of the
partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltext.functions.formatting import nine_decimals, round_volatility
from voltext.session import reliable_checkpoint

LOWEST = "lowest"
HIGHEST = "highest"
DEFAULT_K = 10

# Probabilities reported by the quantile queries.
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def order_key(order: str) -> Column:
    """The sort key of the volatility ranking for ``order``."""
    if order == "numeric":
        return F.col("volatility")
    if order == "text":
        return nine_decimals(F.col("volatility"))
    raise ValueError(f"order must be 'numeric' or 'text', not {order!r}")


def number_rows(df: DataFrame, order_cols: list[Column], pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add a global 1-based position in the order of ``order_cols``.

    The rows are range-partitioned on the order (Spark samples the bounds,
    so ties on the first column are split by the next ones), checkpointed so
    that sizing and numbering see the same partitions, numbered within each
    partition, and shifted by the sizes of all earlier partitions.  Only one
    small row per partition is broadcast.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_names = [f"_k{i}" for i in range(len(order_cols))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(order_cols, key_names)])
    ranged = reliable_checkpoint(
        keyed.repartitionByRange(parts, *[F.col(n) for n in key_names]).withColumn("_part", F.spark_partition_id())
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*[F.col(n) for n in key_names]))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset", *key_names)
    )


def rank_by_volatility(eligible: DataFrame, order: str = "numeric") -> DataFrame:
    """Number every eligible symbol from least to most volatile:
    ``pos, symbol, volatility`` with ``pos`` a permutation of 1..n."""
    numbered = number_rows(eligible.select("symbol", "volatility"), [order_key(order), F.col("symbol")])
    return numbered.select(F.col("pos").cast("bigint"), "symbol", "volatility")


def _number_small(df: DataFrame, order_cols: list[Column]) -> Column:
    # Window over the at most k rows that survive a limit.
    return F.row_number().over(Window.orderBy(*order_cols)).cast("bigint")


def lowest_k(eligible: DataFrame, k: int = DEFAULT_K, order: str = "numeric") -> DataFrame:
    """Positions 1..min(k, n): ``pos, symbol, volatility``."""
    key = order_key(order)
    top = eligible.select("symbol", "volatility", key.alias("_key")).orderBy("_key", "symbol").limit(k)
    return top.select(_number_small(top, [F.col("_key"), F.col("symbol")]).alias("pos"), "symbol", "volatility")


def highest_k(eligible: DataFrame, k: int = DEFAULT_K, order: str = "numeric", n: Column | None = None) -> DataFrame:
    """Positions above n - k, numbered by their ascending position so the
    most volatile symbol has ``pos = n``.  ``n`` defaults to a scalar
    subquery counting ``eligible``."""
    key = order_key(order)
    total = n if n is not None else eligible.agg(F.count(F.lit(1))).scalar()
    top = (
        eligible.select("symbol", "volatility", key.alias("_key"))
        .orderBy(F.col("_key").desc(), F.col("symbol").desc())
        .limit(k)
    )
    from_top = _number_small(top, [F.col("_key").desc(), F.col("symbol").desc()])
    return top.select((total + 1 - from_top).cast("bigint").alias("pos"), "symbol", "volatility")


def volatility_extremes(eligible: DataFrame, k: int = DEFAULT_K, order: str = "numeric") -> DataFrame:
    """Both ends of the ranking: ``section, pos, symbol, volatility`` with
    section ``lowest`` for positions 1..min(k, n) and ``highest`` for
    positions above max(k, n - k); each symbol appears at most once."""
    low = lowest_k(eligible, k, order).select(F.lit(LOWEST).alias("section"), "*")
    high = (
        highest_k(eligible, k, order)
        .filter(F.col("pos") > k)
        .select(F.lit(HIGHEST).alias("section"), "*")
    )
    return low.unionByName(high)


def most_volatile_per_year(yearly: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per calendar year the k symbols with the highest positive volatility:
    ``year, rank, symbol, volatility`` (rounded).  The rank filter lets
    Spark limit each year's rows per partition before the shuffle."""
    rounded = yearly.filter(F.col("volatility") > 0).select(
        "year", "symbol", round_volatility(F.col("volatility")).alias("volatility")
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.col("volatility").desc(), F.col("symbol")))
    return (
        rounded.withColumn("rank", rank.cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("year", "rank", "symbol", "volatility")
    )


def nearest_rank_quantiles(ranked: DataFrame, probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES) -> DataFrame:
    """Exact nearest-rank quantiles of a ranking: ``p, volatility`` where the
    value sits at position ceil(p * n).  The rank is computed in integer
    hundredths so that binary rounding of ``p * n`` cannot shift it."""
    spark = ranked.sparkSession
    n = ranked.agg(F.count(F.lit(1))).scalar()
    hundredths = [int(round(p * 100)) for p in probabilities]
    probs = spark.createDataFrame([(h,) for h in hundredths], "p100 int")
    wanted = probs.select(
        (F.col("p100") / F.lit(100.0)).alias("p"),
        ((F.col("p100") * n + 99) / 100).cast("bigint").alias("pos"),
    ).filter(F.col("pos") >= 1)
    return wanted.join(ranked.select("pos", "volatility"), "pos").select("p", "volatility")


def volatility_histogram(eligible: DataFrame, width_billionths: int = 50_000_000, last_bucket: int = 100) -> DataFrame:
    """Symbols per volatility bucket of width 0.05 (``bucket_lo, n``); the
    last bucket holds every value of 5.0 or more.  Buckets are computed on
    the exact integer number of billionths."""
    billionths = F.round(F.col("volatility") * F.lit(1e9)).cast("bigint")
    index = F.least(F.floor(billionths / F.lit(width_billionths)), F.lit(last_bucket))
    return (
        eligible.groupBy(index.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select((F.col("bucket") * F.lit(0.05)).alias("bucket_lo"), "n")
    )


def approx_quantiles(
    values: DataFrame,
    column: str = "volatility",
    probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles in one pass with bounded memory
    (``percentile_approx``); the rank error is at most n / accuracy."""
    approx = values.agg(
        F.percentile_approx(column, list(probabilities), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    return approx.filter(F.col("n") > 0).select(
        F.posexplode(F.col("q")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").alias(column),
    )
