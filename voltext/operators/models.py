"""Forecasts, models and checks learned from price histories.

All four work on the collapsed series (one row per symbol and month, or per
symbol and trading day), so a window partitioned by symbol holds at most
a calendar's worth of rows however skewed the raw lines are: a few hundred
months or a few thousand trading days.  Model fitting uses Spark ML, whose
optimizers aggregate gradients across executors; nothing is collected to
the driver except fitted coefficients and centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltext.functions.parsing import is_finite

# --- volatility forecast -------------------------------------------------------

DEFAULT_DECAY = 0.97
DEFAULT_MIN_HISTORY = 6


def finite_returns(returns: DataFrame) -> DataFrame:
    """Monthly returns that are numbers: no NULL, NaN or infinity."""
    return returns.filter(F.col("monthly_return").isNotNull() & is_finite(F.col("monthly_return")))


def _month_number(ym: Column) -> Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def _deviation(years: Column) -> Column:
    """Sample standard deviation of the months behind an array of yearly
    counts, means and sums of squared deviations; NULL for fewer than two.
    Merging deviations keeps equal returns at zero, where subtracting two
    large sums would not."""

    def merged(all_: Column, year: Column) -> Column:
        n, gap = all_["n"] + year["n"], year["mean"] - all_["mean"]
        return F.struct(
            n.alias("n"),
            (all_["mean"] + gap * year["n"] / n).alias("mean"),
            (all_["squares"] + year["squares"] + gap * gap * all_["n"] * year["n"] / n).alias("squares"),
        )

    none = F.struct(*(F.lit(0.0).alias(name) for name in ("n", "mean", "squares")))
    return F.aggregate(years, none, merged, lambda all_: F.when(all_["n"] >= 2, F.sqrt(all_["squares"] / (all_["n"] - 1))))


def volatility_forecast(returns: DataFrame, decay: float = DEFAULT_DECAY, min_history: int = DEFAULT_MIN_HISTORY) -> DataFrame:
    """Forecast each symbol's volatility of monthly returns for every next
    calendar year from the months before it.

    For every year after a symbol's first (and the year after its last) the
    row holds two forecasts made at the start of that year: the sample
    standard deviation of all earlier monthly returns, and an exponentially
    weighted one (RiskMetrics style, zero mean, weight ``decay`` per month of
    age).  ``realized_volatility`` is the sample standard deviation of the
    year's own months, NULL when fewer than two, so forecast error can be
    measured on history.  With fewer than ``min_history`` earlier months both
    forecasts are NULL.

    Columns: ``symbol, forecast_year, n_history_months, historical_volatility,
    ewma_volatility, n_realized_months, realized_volatility``.
    """
    if not 0.5 <= decay < 1:
        raise ValueError("decay must be in [0.5, 1)")
    rets = finite_returns(returns).select(
        "symbol", _month_number(F.col("year_month")).alias("m"), F.col("monthly_return").alias("r")
    )
    year = F.floor(F.col("m") / 12).cast("int")
    # Age in months relative to the last month of the return's own year.
    age = (year * 12 + 11 - F.col("m")).cast("double")
    yearly = rets.groupBy("symbol", year.alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.struct(
            F.count("r").cast("double").alias("n"), F.avg("r").alias("mean"), (F.var_pop("r") * F.count("r")).alias("squares")
        ).alias("moments"),
        F.sum(F.pow(F.lit(decay), age) * F.col("r") * F.col("r")).alias("e2"),
        F.sum(F.pow(F.lit(decay), age)).alias("ew"),
    )
    by_symbol = Window.partitionBy("symbol")
    ordered = by_symbol.orderBy("year")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    through = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Year y's weighted sums are moved to a common base year (the symbol's
    # first) with decay^(-12 (y - base)); a forecast for year Y scales the
    # running sum back by decay^(12 (Y - 1 - base)).
    base = F.min("year").over(by_symbol)
    shift = F.pow(F.lit(decay), F.lit(-12.0) * (F.col("year") - base))
    cols = ("n", "e2", "ew")
    staged = yearly.select(
        "*",
        base.alias("base"),
        F.max("year").over(by_symbol).alias("last_year"),
        *[F.sum(F.col(c) * (shift if c in ("e2", "ew") else F.lit(1))).over(before).alias(f"b_{c}") for c in cols],
        *[F.sum(F.col(c) * (shift if c in ("e2", "ew") else F.lit(1))).over(through).alias(f"t_{c}") for c in cols],
        F.collect_list("moments").over(before).alias("b_moments"),
        F.collect_list("moments").over(through).alias("t_moments"),
    )

    def forecast(target: Column, prefix: str, realized: bool) -> Column:
        unshift = F.pow(F.lit(decay), F.lit(12.0) * (target - 1 - F.col("base")))
        n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0)).cast("bigint")
        return F.struct(
            target.alias("forecast_year"),
            n.alias("n_history_months"),
            F.when(n >= min_history, _deviation(F.col(f"{prefix}_moments"))).alias("historical_volatility"),
            F.when(n >= min_history, F.sqrt(F.col(f"{prefix}_e2") * unshift / (F.col(f"{prefix}_ew") * unshift))).alias(
                "ewma_volatility"
            ),
            (F.col("n") if realized else F.lit(0)).cast("bigint").alias("n_realized_months"),
            (_deviation(F.array("moments")) if realized else F.lit(None).cast("double")).alias(
                "realized_volatility"
            ),
        )

    this_year = forecast(F.col("year"), "b", True)
    next_year = forecast(F.col("year") + 1, "t", False)
    rows = F.when(F.col("year") == F.col("last_year"), F.array(this_year, next_year)).otherwise(F.array(this_year))
    return (
        staged.select("symbol", F.explode(rows).alias("f"))
        .select("symbol", "f.*")
        .filter(F.col("n_history_months") > 0)
    )


def volatility_forecast_error(forecasts: DataFrame) -> DataFrame:
    """How far each forecast method was from the realized volatility, over all
    symbols and years that have both.

    Columns: ``method`` (historical or ewma), ``n_forecasts``, ``mean_error``
    (positive where the forecast was too high), ``mean_absolute_error`` and
    ``root_mean_squared_error``.  A method without such years has no row.
    """
    methods = F.array(
        *(
            F.struct(F.lit(name).alias("method"), (F.col(f"{name}_volatility") - F.col("realized_volatility")).alias("error"))
            for name in ("historical", "ewma")
        )
    )
    return (
        forecasts.select(F.inline(methods))
        .where(F.col("error").isNotNull())
        .groupBy("method")
        .agg(
            F.count("error").alias("n_forecasts"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_absolute_error"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("root_mean_squared_error"),
        )
    )


# --- sign of next month's return -------------------------------------------------

SIGN_LAGS = 3


def return_sign_features(returns: DataFrame, lags: int = SIGN_LAGS) -> DataFrame:
    """One row per symbol-month whose ``lags`` preceding calendar months all
    have a return: ``symbol, year_month, m, lag_1 .. lag_k, label`` where
    ``label`` is 1.0 when the month's return is positive.  Lagged returns
    are signed logarithms, so an unadjusted split does not dominate the fit."""
    rets = finite_returns(returns).select(
        "symbol", "year_month", _month_number(F.col("year_month")).alias("m"), "monthly_return"
    )
    w = Window.partitionBy("symbol").orderBy("m")
    lagged = rets.select(
        "*",
        *[F.lag("m", i).over(w).alias(f"m_{i}") for i in range(1, lags + 1)],
        *[F.lag("monthly_return", i).over(w).alias(f"raw_{i}") for i in range(1, lags + 1)],
    )
    consecutive = F.lit(True)
    for i in range(1, lags + 1):
        consecutive = consecutive & (F.col(f"m_{i}") == F.col("m") - i)
    signed_log = lambda x: F.signum(x) * F.log1p(F.abs(x))
    return lagged.filter(consecutive).select(
        "symbol",
        "year_month",
        "m",
        *[signed_log(F.col(f"raw_{i}")).alias(f"lag_{i}") for i in range(1, lags + 1)],
        (F.col("monthly_return") > 0).cast("double").alias("label"),
    )


def fit_return_sign_model(train: DataFrame, lags: int = SIGN_LAGS, reg: float = 0.01) -> PipelineModel:
    """Logistic regression of ``label`` on the lagged returns."""
    assembler = VectorAssembler(inputCols=[f"lag_{i}" for i in range(1, lags + 1)], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg)
    return Pipeline(stages=[assembler, model]).fit(train)


def return_sign_model(returns: DataFrame, test_share: float = 0.25, lags: int = SIGN_LAGS) -> DataFrame:
    """Learn to predict whether a symbol's next monthly return is positive
    from its ``lags`` preceding monthly returns, and score every month.

    The split is by time: months in the last ``test_share`` of the labelled
    months (by an approximate quantile of the month) are held out, the rest
    train the model.  Columns: ``symbol, year_month, split ('train' or
    'test'), probability, predicted, actual``.
    """
    features = return_sign_features(returns, lags)
    first, cut = features.agg(F.min("m"), F.percentile_approx("m", 1 - test_share, 10_000)).first()
    if cut is None:
        return features.sparkSession.createDataFrame(
            [], "symbol string, year_month string, split string, probability double, predicted boolean, actual boolean"
        )
    if first == cut:  # no earlier month to learn from
        return features.select(
            "symbol",
            "year_month",
            F.lit("test").alias("split"),
            F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("boolean").alias("predicted"),
            (F.col("label") == 1.0).alias("actual"),
        )
    split = F.when(F.col("m") >= F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    labelled = features.withColumn("split", split)
    model = fit_return_sign_model(labelled.filter(F.col("split") == "train"), lags)
    scored = model.transform(labelled)
    return scored.select(
        "symbol",
        "year_month",
        "split",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
        (F.col("label") == 1.0).alias("actual"),
    )


# --- clusters of return profiles -------------------------------------------------

DEFAULT_CLUSTERS = 4
PROFILE_FEATURES = ("mean_return", "log_volatility", "beta")


def return_profiles(stats: DataFrame, betas: DataFrame) -> DataFrame:
    """Per symbol its mean monthly return, volatility and beta to the index,
    for symbols where all three are defined and the volatility is positive."""
    profile = stats.filter(F.col("volatility") > 0).join(betas.select("symbol", "beta"), "symbol")
    return profile.select(
        "symbol", "mean_return", "volatility", "beta", F.log(F.col("volatility")).alias("log_volatility")
    ).filter(F.col("mean_return").isNotNull() & ~F.isnan("mean_return") & ~F.isnan("beta"))


def symbol_clusters(profiles: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 7) -> DataFrame:
    """k-means clusters of symbols on standardized mean return, log
    volatility and beta (k-means|| initialisation, fixed seed).

    Columns: ``symbol, mean_return, volatility, beta, cluster, distance``,
    the distance being to the cluster centre in standardized units.  With
    fewer than k distinct profiles there are that many clusters.
    """
    # Spark's k-means can fail with fewer than k distinct points; a small
    # universe gets fewer clusters rather than an error.
    distinct_points = profiles.select(*PROFILE_FEATURES).distinct().count()
    if distinct_points == 0:
        return profiles.sparkSession.createDataFrame(
            [], "symbol string, mean_return double, volatility double, beta double, cluster int, distance double"
        )
    if distinct_points == 1:
        # One distinct profile is one cluster, and every symbol is its centre.
        return profiles.select(
            "symbol", "mean_return", "volatility", "beta", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    k = min(k, distinct_points)
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])[F.col("cluster")]
    x = vector_to_array("features")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(x, centre_col, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    return scored.select("symbol", "mean_return", "volatility", "beta", F.col("cluster").cast("int"), distance.alias("distance"))


# --- vendor-error prices ---------------------------------------------------------

SPIKE_FACTOR = 3.0
JUMP_FACTOR = 5.0
HISTORY_DAYS = 20
MIN_HISTORY_DAYS = 5

ZERO_PRICE = "zero_price"
ISOLATED_SPIKE = "isolated_spike"
HISTORY_JUMP = "history_jump"


def price_anomalies(
    prices: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    jump_factor: float = JUMP_FACTOR,
    history_days: int = HISTORY_DAYS,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Daily prices that look like vendor errors, judged against the
    symbol's own neighbouring and recent prices.

    Reasons, first match wins: ``zero_price`` (a price of 0 or below);
    ``isolated_spike`` (at least ``spike_factor`` times above, or below, both
    the previous and the next trading day's price, so it reverts at once);
    ``history_jump`` (at least ``jump_factor`` times away from the median of
    the previous ``history_days`` positive prices, given at least
    ``min_history_days`` of them; an unadjusted split shows up this way).

    Columns: ``symbol, trade_date, adj_close, prev_close, next_close,
    reference_price, ratio_to_reference, reason``.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    history = w.rowsBetween(-history_days, -1)
    positive = F.when(F.col("adj_close") > 0, F.col("adj_close"))
    series = prices.select(
        "symbol",
        "trade_date",
        "adj_close",
        F.lag("adj_close").over(w).alias("prev_close"),
        F.lead("adj_close").over(w).alias("next_close"),
        F.array_sort(F.collect_list(positive).over(history)).alias("recent"),
    ).withColumn("n_history", F.size("recent"))
    # Median of the (at most ``history_days``) recent positive prices.
    lower = F.element_at("recent", ((F.col("n_history") + 1) / 2).cast("int"))
    upper = F.element_at("recent", (F.col("n_history") / 2 + 1).cast("int"))
    series = series.withColumn("reference_price", F.when(F.col("n_history") > 0, (lower + upper) / 2))
    p, prev, nxt, ref = (F.col(c) for c in ("adj_close", "prev_close", "next_close", "reference_price"))
    neighbours = (prev > 0) & (nxt > 0)
    up = (p >= prev * spike_factor) & (p >= nxt * spike_factor)
    down = (p * spike_factor <= prev) & (p * spike_factor <= nxt)
    has_ref = (F.col("n_history") >= min_history_days) & (ref > 0)
    ratio = F.when(p > 0, p / ref)
    jump = (ratio >= jump_factor) | (ratio <= 1.0 / jump_factor)
    reason = (
        F.when(p <= 0, F.lit(ZERO_PRICE))
        .when(neighbours & (up | down), F.lit(ISOLATED_SPIKE))
        .when(has_ref & jump, F.lit(HISTORY_JUMP))
    )
    return (
        series.select(
            "symbol",
            "trade_date",
            "adj_close",
            "prev_close",
            "next_close",
            F.when(has_ref, ref).alias("reference_price"),
            F.when(has_ref, ratio).alias("ratio_to_reference"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )

