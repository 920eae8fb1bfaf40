"""Named reports over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``price_lines.parquet``, ``text_lines.parquet``, ``return_lines.parquet``,
``volatility_lines.parquet``, ``lineitem.parquet``, ``documents.parquet``)
and returns a lazy DataFrame.  They wire the sources and operators
together; all of the work is in those modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from voltext.functions.text import tokens
from voltext.operators import (
    associations,
    backtest,
    coverage,
    evidence,
    market,
    models,
    portfolios,
    ranking,
    regimes,
    report_history,
    returns,
    splits,
    vocabulary,
    words,
)
from voltext.session import reliable_checkpoint, stored
from voltext.sources import prices as price_source
from voltext.sources import stages
from voltext.sources.lines import distinct_lines


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "price_lines")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_lines").select("file_name", "line_no", "line")


def _prices(spark, tables_dir):
    return price_source.read_prices(price_lines(spark, tables_dir))


def _endpoints(spark, tables_dir):
    return returns.month_endpoints(_prices(spark, tables_dir))


def _returns(spark, tables_dir):
    return returns.monthly_returns(_endpoints(spark, tables_dir))


def _stats(spark, tables_dir):
    return returns.return_stats(_returns(spark, tables_dir))


def _eligible(spark, tables_dir, pinned: bool = False):
    eligible = returns.eligible_volatility(_stats(spark, tables_dir))
    # The eligible table has one small row per symbol; pinning it lets the
    # count and both ends of the ranking read the same rows once.
    return reliable_checkpoint(eligible) if pinned else eligible


def _tokens(spark, tables_dir):
    return words.line_tokens(text_lines(spark, tables_dir))


def _word_counts(spark, tables_dir):
    return words.word_count(_tokens(spark, tables_dir).select("word"))


# --- ingestion ----------------------------------------------------------


def read_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily prices, one row per symbol and trade date."""
    return _prices(spark, tables_dir)


def read_monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored monthly-return stage lines as symbol, month and return."""
    return stages.read_monthly_returns(table(spark, tables_dir, "return_lines"))


def read_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored volatility stage lines with a finite value."""
    return stages.read_volatility(table(spark, tables_dir, "volatility_lines"))


def price_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed price data lines with the failed check."""
    return price_source.price_line_quarantine(
        distinct_lines(price_lines(spark, tables_dir).select("file_name", "line_no", "line"))
    )


def return_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable monthly-return stage lines with the reason."""
    return stages.return_line_quarantine(table(spark, tables_dir, "return_lines"))


def volatility_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped or malformed volatility stage lines with the reason."""
    return stages.volatility_line_quarantine(table(spark, tables_dir, "volatility_lines"))


def price_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price file: ignored, malformed and valid lines and date range."""
    return coverage.price_file_summary(price_lines(spark, tables_dir))


def duplicate_price_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days reported by more than one line."""
    return coverage.duplicate_price_dates(price_lines(spark, tables_dir))


def late_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived after a later day of their symbol."""
    return coverage.late_price_lines(price_lines(spark, tables_dir))


# --- monthly returns and volatility ---------------------------------------


def month_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last trading day and price of every symbol-month."""
    return _endpoints(spark, tables_dir)


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of every symbol within every calendar month."""
    return _returns(spark, tables_dir)


def return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months, mean return and volatility per symbol."""
    return _stats(spark, tables_dir)


def eligible_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with positive volatility, rounded to nine decimals."""
    return _eligible(spark, tables_dir)


def count_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of symbols eligible for the ranking."""
    return returns.count_symbols(_eligible(spark, tables_dir))


def ineligible_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols left out of the ranking, with the reason."""
    return returns.ineligible_symbols(_stats(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History span, trading days and months, and missing months per symbol."""
    return coverage.symbol_coverage(_endpoints(spark, tables_dir))


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months without a price inside each symbol's history."""
    return coverage.missing_months(_endpoints(spark, tables_dir))


def yearly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility of each symbol's monthly returns within each year."""
    return returns.yearly_volatility(_returns(spark, tables_dir))


def rolling_volatility_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month volatility for every symbol and month."""
    return market.rolling_volatility(_returns(spark, tables_dir), 12)


def robust_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility after iteratively trimming three-sigma outliers."""
    return market.robust_volatility(_returns(spark, tables_dir))


# --- ranking ------------------------------------------------------------


def rank_by_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible symbol numbered from least to most volatile."""
    return ranking.rank_by_volatility(_eligible(spark, tables_dir, pinned=True), "numeric")


def rank_by_volatility_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible symbols numbered by the text of their nine-decimal volatility."""
    return ranking.rank_by_volatility(_eligible(spark, tables_dir, pinned=True), "text")


def lowest_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten least volatile eligible symbols."""
    return ranking.lowest_k(_eligible(spark, tables_dir), 10)


def highest_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most volatile eligible symbols, numbered by ascending position."""
    return ranking.highest_k(_eligible(spark, tables_dir, pinned=True), 10)


def volatility_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ends of the volatility ranking."""
    return ranking.volatility_extremes(_eligible(spark, tables_dir, pinned=True), 10, "numeric")


def volatility_extremes_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ends of the ranking in nine-decimal text order."""
    return ranking.volatility_extremes(_eligible(spark, tables_dir, pinned=True), 10, "text")


def volatility_report_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months that make each reported symbol volatile, and the price lines behind them."""
    endpoints = reliable_checkpoint(_endpoints(spark, tables_dir))
    eligible = returns.eligible_volatility(returns.return_stats(returns.monthly_returns(endpoints)))
    reported = reliable_checkpoint(ranking.volatility_extremes(reliable_checkpoint(eligible)))
    return evidence.report_evidence(endpoints, reported, price_source.valid_price_lines(price_lines(spark, tables_dir)))


def volatility_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the volatility report from one monthly run to the next."""
    return report_history.report_changes(price_source.valid_price_lines(price_lines(spark, tables_dir)))


def most_volatile_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year the ten symbols with the highest volatility."""
    return ranking.most_volatile_per_year(returns.yearly_volatility(_returns(spark, tables_dir)), 10)


def volatility_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank quantiles of the eligible volatilities."""
    ranked = ranking.rank_by_volatility(_eligible(spark, tables_dir, pinned=True), "numeric")
    return ranking.nearest_rank_quantiles(ranked)


def volatility_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible symbols per volatility bucket of width 0.05."""
    return ranking.volatility_histogram(_eligible(spark, tables_dir))


def approx_volatility_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the eligible volatilities in one pass."""
    return ranking.approx_quantiles(_eligible(spark, tables_dir), "volatility", accuracy=10_000)


def approx_monthly_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of returns per month."""
    defined = market.defined_returns(_returns(spark, tables_dir))
    return defined.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.percentile_approx("monthly_return", [0.5, 0.9], 10_000).alias("q"),
    ).select("year_month", "n_symbols", F.col("q")[0].alias("median_return"), F.col("q")[1].alias("p90_return"))


def lineitem_volatility_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volatility extremes of stand-in prices built from order lines,
    one symbol per supplier."""
    lineitem = table(spark, tables_dir, "lineitem")
    ship = F.col("l_shipdate")
    if isinstance(lineitem.schema["l_shipdate"].dataType, TimestampType):
        # An instant: take its UTC calendar date whatever the session zone.
        ship_date = F.date_from_unix_date(F.floor(F.unix_micros(ship) / F.lit(86_400_000_000)).cast("int"))
    else:
        ship_date = ship.cast("date")
    prices = (
        lineitem.filter(
            F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull() & F.col("l_extendedprice").isNotNull()
        )
        .select(
            F.concat(F.lit("S"), F.col("l_suppkey").cast("string")).alias("symbol"),
            ship_date.alias("trade_date"),
            F.col("l_extendedprice").cast("double").alias("adj_close"),
        )
        .groupBy("symbol", "trade_date")
        .agg(F.max("adj_close").alias("adj_close"))
    )
    eligible = reliable_checkpoint(returns.volatility_from_prices(prices))
    return ranking.volatility_extremes(eligible, 10, "numeric")


# --- market views ---------------------------------------------------------


def monthly_cross_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month the number of symbols and the spread of their returns."""
    return market.monthly_cross_section(_returns(spark, tables_dir))


def equal_weight_index_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly return and level of the equal-weight index."""
    return market.equal_weight_index(_returns(spark, tables_dir))


def beta_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's beta and correlation to the equal-weight index."""
    rets = reliable_checkpoint(_returns(spark, tables_dir))
    return market.beta_to_index(rets, market.equal_weight_index(rets))


def volatility_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's historical and exponentially weighted volatility
    forecasts for every next year, with the realized value."""
    return models.volatility_forecast(_returns(spark, tables_dir))


def volatility_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of each forecast method against the realized volatility."""
    return models.volatility_forecast_error(volatility_forecast(spark, tables_dir))


def return_sign_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of a logistic model of next month's return sign, held-out
    months marked ``test``."""
    return models.return_sign_model(reliable_checkpoint(_returns(spark, tables_dir)))


def symbol_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means clusters of symbols by mean return, volatility and beta."""
    rets = reliable_checkpoint(_returns(spark, tables_dir))
    betas = market.beta_to_index(rets, market.equal_weight_index(rets))
    profiles = reliable_checkpoint(models.return_profiles(returns.return_stats(rets), betas))
    return models.symbol_clusters(profiles)


def price_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices that look like vendor errors."""
    return models.price_anomalies(_prices(spark, tables_dir))


def return_correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of symbols with strongly correlated monthly returns."""
    return market.return_correlation_pairs(reliable_checkpoint(_returns(spark, tables_dir)))


def correlated_symbol_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols grouped by chains of strongly correlated pairs."""
    return market.connected_groups(return_correlation_pairs(spark, tables_dir))


def volatility_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns of each year's least and most volatile symbols in the next year."""
    rets = reliable_checkpoint(_returns(spark, tables_dir))
    return backtest.volatility_backtest(rets, returns.yearly_volatility(rets))


def minimum_variance_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year the mix of symbols that was least volatile as a whole."""
    return portfolios.minimum_variance_portfolios(_returns(spark, tables_dir))


def volatility_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calm and turbulent periods of each symbol."""
    return regimes.volatility_regimes(reliable_checkpoint(_returns(spark, tables_dir)))


# --- words --------------------------------------------------------------


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of the text collection with its position."""
    return _tokens(spark, tables_dir)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return _word_counts(spark, tables_dir)


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts within each file."""
    return words.word_count_per_file(_tokens(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words."""
    return words.top_words(_word_counts(spark, tables_dir), 100)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word the number of files it occurs in."""
    return words.document_frequency(_tokens(spark, tables_dir))


def file_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines, tokens and distinct words per file."""
    return words.file_token_stats(distinct_lines(text_lines(spark, tables_dir)))


def distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total tokens and distinct words."""
    return words.distinct_words(_word_counts(spark, tables_dir))


def word_count_casefold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts ignoring case."""
    return words.word_count_casefold(_tokens(spark, tables_dir).select("word"))


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the text column of a document table."""
    documents = table(spark, tables_dir, "documents").select("text")
    return words.word_count(words.words(documents, "text"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass estimate of the number of distinct words.  Repeated lines add
    no new word, so they are not removed first."""
    lines = table(spark, tables_dir, "text_lines")
    return words.approx_distinct_words(lines.select(F.explode(tokens("line")).alias("word")))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hundred most frequent words with bounded memory."""
    return words.approx_top_words(_tokens(spark, tables_dir).select("word"), 100)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.max_drawdown(_prices(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return associations.file_keywords(words.word_count_per_file(_tokens(spark, tables_dir)))


def word_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that follow each word far more often than chance."""
    return associations.word_associations(associations.neighbour_counts(distinct_lines(text_lines(spark, tables_dir))))


def vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary shared by each pair of folders, from one stored
    summary per file.  Repeated lines add no word, so they are not removed."""
    lines = text_lines(spark, tables_dir).select("file_name", F.explode(tokens("line")).alias("word"))
    return vocabulary.vocabulary_overlap(stored(vocabulary.file_sketches(lines), "file-vocabulary"))
