"""Batch jobs that read folders of files and write folders of files.

The volatility report runs as three jobs chained through text stage folders,
each reading the text output of the one before:

1. ``monthly_returns_job``: price files -> ``SYMBOL-yyyy-MM<TAB>return``
2. ``volatility_job``: return stage -> ``SYMBOL<TAB>volatility`` and the
   eligible-symbol count
3. ``extremes_report_job``: volatility stage -> the report file

Each job reads the published output of the previous one, so the chain
restarts from the first stage that is missing (``volatility_report`` with
``resume=True``), and no stage's lineage reaches back past a finished
stage.  Every output is written to a hidden attempt folder and renamed into
place when complete (see :mod:`voltext.sources.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltext.functions.formatting import (
    HIGHEST_HEADING,
    LOWEST_HEADING,
    REPORT_SPACER,
    double_text,
    nine_decimals,
)
from voltext.operators import ranking, returns, words
from voltext.session import reliable_checkpoint
from voltext.sources import prices as price_source
from voltext.sources import stages
from voltext.sources.lines import read_text_files
from voltext.sources.sinks import (
    attempt_path,
    completed,
    path_exists,
    publish,
    read_numbered_lines,
    require_absent,
    set_aside,
    write_key_values,
    write_single_text_file,
)

QUARANTINE_FOLDER = "_quarantine"
MONTHLY_RETURNS_STAGE = "monthly-returns"
VOLATILITY_STAGE = "volatility"
VOLATILITY_COUNT = "volatility-count"


def _stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every part file under ``path`` as ``file_path, line_no,
    line`` (line numbers are not known for raw files)."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


# --- job 1 ----------------------------------------------------------------


def write_monthly_returns_stage(spark: SparkSession, price_lines: DataFrame, output_dir: str) -> None:
    """Compute monthly returns from price lines and publish them as
    ``key<TAB>value`` part files sorted by key, with the quarantined lines in
    a hidden ``_quarantine`` folder inside."""
    require_absent(spark, output_dir)
    attempt = attempt_path(output_dir)
    rets = returns.returns_from_prices(price_source.read_prices(price_lines))
    key = F.concat(F.col("symbol"), F.lit("-"), F.col("year_month"))
    # An undefined return (zero first price) is stored as NaN.
    value = F.coalesce(double_text(F.col("monthly_return")), F.lit("NaN"))
    write_key_values(rets, attempt, key, value)
    price_source.price_line_quarantine(price_lines).write.parquet(f"{attempt}/{QUARANTINE_FOLDER}")
    publish(spark, attempt, output_dir)


def read_monthly_returns_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """A published return stage as ``key, monthly_return``."""
    lines = spark.read.text(stage_dir)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        stages.stage_number(F.substring_index("value", "\t", -1)).alias("monthly_return"),
    )


def monthly_returns_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job 1: every price file under ``input_dir`` (symbol from the file
    name) to the monthly-return stage in ``output_dir``.  Returns the stage
    as written: ``key, monthly_return``."""
    write_monthly_returns_stage(spark, read_text_files(spark, input_dir), output_dir)
    return read_monthly_returns_stage(spark, output_dir)


# --- job 2 ----------------------------------------------------------------


def write_volatility_stage(spark: SparkSession, return_lines: DataFrame, output_dir: str, count_dir: str) -> None:
    """Volatility of stored monthly returns, published as ``symbol<TAB>value``
    part files sorted by symbol with nine decimals, plus the eligible-symbol
    count as a one-line folder and the unreadable lines in ``_quarantine``."""
    require_absent(spark, output_dir, count_dir)
    attempt = attempt_path(output_dir)
    eligible = reliable_checkpoint(returns.stage_volatility(stages.read_monthly_returns(return_lines)))
    write_key_values(eligible, attempt, F.col("symbol"), nine_decimals(F.col("volatility")))
    stages.return_line_quarantine(return_lines).write.parquet(f"{attempt}/{QUARANTINE_FOLDER}")
    count_attempt = attempt_path(count_dir)
    returns.count_symbols(eligible).select(F.col("n").cast("string").alias("value")).coalesce(1).write.text(
        count_attempt
    )
    publish(spark, attempt, output_dir)
    publish(spark, count_attempt, count_dir)


def read_volatility_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """A published volatility stage as ``symbol, volatility``."""
    return stages.read_volatility(_stage_lines(spark, stage_dir))


def volatility_job(spark: SparkSession, input_dir: str, output_dir: str, count_dir: str | None = None) -> DataFrame:
    """Job 2: monthly-return stage lines under ``input_dir`` to the
    volatility stage.  Returns ``symbol, volatility`` as written."""
    count_dir = count_dir or f"{output_dir.rstrip('/')}-count"
    write_volatility_stage(spark, _stage_lines(spark, input_dir), output_dir, count_dir)
    return read_volatility_stage(spark, output_dir)


# --- job 3 ----------------------------------------------------------------


def report_lines(extremes: DataFrame) -> DataFrame:
    """The report as ``line_no, line``: for each non-empty section a spacer,
    its heading and its rows in ascending position."""
    block = F.when(F.col("section") == ranking.LOWEST, 0).otherwise(1)
    rows = extremes.select(
        block.alias("block"),
        (F.col("pos") + 1).alias("seq"),
        F.concat(F.col("symbol"), F.lit("\t"), nine_decimals(F.col("volatility"))).alias("line"),
    )
    sections = extremes.select(block.alias("block")).distinct()
    heading = F.when(F.col("block") == 0, F.lit(LOWEST_HEADING)).otherwise(F.lit(HIGHEST_HEADING))
    headers = sections.select("block", F.lit(0).cast("bigint").alias("seq"), F.lit(REPORT_SPACER).alias("line")).unionByName(
        sections.select("block", F.lit(1).cast("bigint").alias("seq"), heading.alias("line"))
    )
    # At most 2k + 4 lines, so one window orders them.
    line_no = F.row_number().over(Window.orderBy("block", "seq")).cast("bigint")
    return rows.unionByName(headers).select(line_no.alias("line_no"), "line")


def write_report(spark: SparkSession, extremes: DataFrame, output_dir: str) -> None:
    """Publish the report of ``extremes`` as one text file in ``output_dir``."""
    require_absent(spark, output_dir)
    attempt = attempt_path(output_dir)
    write_single_text_file(report_lines(extremes), attempt)
    publish(spark, attempt, output_dir)


def entry_extremes(entries: DataFrame, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Both ends of a ranking of stored volatility entries, where a symbol on
    two lines is two entries and zero values stay."""
    return ranking.volatility_extremes(reliable_checkpoint(entries), k, "numeric")


def extremes_report_job(spark: SparkSession, input_dir: str, output_dir: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Job 3: volatility stage lines under ``input_dir`` to the report in
    ``output_dir``; the unusable lines go to ``<output_dir>-quarantine`` and
    the number of skipped values, ``n_skipped``, to ``<output_dir>-skipped``.
    Returns the report's ``line_no, line``."""
    lines = _stage_lines(spark, input_dir)
    quarantine_dir, skipped_dir = (f"{output_dir.rstrip('/')}-{part}" for part in ("quarantine", "skipped"))
    require_absent(spark, output_dir, quarantine_dir, skipped_dir)
    stages.volatility_line_quarantine(lines).write.parquet(quarantine_dir)
    stages.skipped_volatility_count(lines).write.parquet(skipped_dir)
    write_report(spark, entry_extremes(stages.read_volatility(lines), k), output_dir)
    return read_numbered_lines(spark, output_dir)


# --- the chained report ------------------------------------------------------


def volatility_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stage_dir: str | None = None,
    k: int = ranking.DEFAULT_K,
    resume: bool = False,
) -> DataFrame:
    """Price files in ``input_dir`` to the extremes report in ``output_dir``,
    keeping both stages under ``stage_dir`` (default ``<output_dir>-stages``).

    Without ``resume`` every output folder must be absent.  With ``resume``
    a stage with its completion marker is reused and the chain recomputes
    from the first missing one.  Partial folders are set aside under hidden
    names, which later reads skip.  Returns the report's
    ``line_no, line``.
    """
    stage_dir = (stage_dir or f"{output_dir.rstrip('/')}-stages").rstrip("/")
    returns_dir = f"{stage_dir}/{MONTHLY_RETURNS_STAGE}"
    volatility_dir = f"{stage_dir}/{VOLATILITY_STAGE}"
    count_dir = f"{stage_dir}/{VOLATILITY_COUNT}"
    if not resume:
        require_absent(spark, output_dir, returns_dir, volatility_dir, count_dir)
    if not completed(spark, returns_dir):
        write_monthly_returns_stage(spark, read_text_files(spark, input_dir), returns_dir)
    if not completed(spark, volatility_dir):
        if path_exists(spark, count_dir):
            set_aside(spark, count_dir)  # it counts a stage that is gone
        write_volatility_stage(spark, _stage_lines(spark, returns_dir), volatility_dir, count_dir)
    elif not completed(spark, count_dir):
        count_attempt = attempt_path(count_dir)
        returns.count_symbols(read_volatility_stage(spark, volatility_dir)).select(
            F.col("n").cast("string").alias("value")
        ).coalesce(1).write.text(count_attempt)
        publish(spark, count_attempt, count_dir)
    if not completed(spark, output_dir):
        write_report(spark, entry_extremes(read_volatility_stage(spark, volatility_dir), k), output_dir)
    return read_numbered_lines(spark, output_dir)


# --- word count --------------------------------------------------------------


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count the words of every text file under ``input_dir`` and publish
    ``word<TAB>n`` part files sorted by word; each word is in one file
    because the counts come out of a shuffle on the word.  Returns
    ``word, n`` as written."""
    require_absent(spark, output_dir)
    attempt = attempt_path(output_dir)
    counts = words.word_count(words.words(read_text_files(spark, input_dir)))
    write_key_values(counts, attempt, F.col("word"), F.col("n").cast("string"))
    publish(spark, attempt, output_dir)
    written = spark.read.text(output_dir)
    return written.select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
    )
