"""Structured Streaming over arriving price lines.

Each function takes a streaming DataFrame of price lines (``file_name,
line_no, line, received_at``), an output folder and a checkpoint folder,
starts the query and returns the :class:`StreamingQuery`.  State lives in
Spark's state store under the checkpoint, so a stopped query resumes where
it left off without losing or repeating lines.

Queries whose results change over time (a late line or a correction moves
an earlier month) write a changelog: every micro-batch stores its updated
rows under ``batch_id=<n>``, overwriting that folder if the batch is
replayed, and :func:`current_rows` reads the latest row of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltext.functions import state as symbol_state
from voltext.operators.returns import simple_return, year_month
from voltext.sources.prices import classify_price_lines, valid_price_lines

PRICE_LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def read_price_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Price lines arriving as Parquet files in ``source_dir``, oldest file
    first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(PRICE_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def changelog_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """The latest row of every key in a changelog folder."""
    log = spark.read.parquet(output_dir)
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    return log.withColumn("_latest", latest).filter(F.col("_latest") == 1).drop("_latest", "batch_id")


def start_query(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_return_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of valid lines per symbol and month.

    The first price is the largest price on the earliest day (the ordering
    key puts higher prices first on equal days) and the last price the
    largest on the latest day, so copies and corrections give the same
    endpoints as the batch reader whatever their arrival order.
    """
    valid = valid_price_lines(lines.select("file_name", "line"))
    month = F.trunc("trade_date", "month")
    agg = valid.groupBy("symbol", month.alias("month_start")).agg(
        F.min_by("adj_close", F.struct(F.col("trade_date"), -F.col("adj_close"))).alias("first_close"),
        F.max_by("adj_close", F.struct(F.col("trade_date"), F.col("adj_close"))).alias("last_close"),
    )
    return agg.select(
        "symbol",
        year_month(F.col("month_start")).alias("year_month"),
        simple_return(F.col("first_close"), F.col("last_close")).alias("monthly_return"),
    )


def stream_monthly_returns(lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep every symbol-month's return current as lines arrive."""
    writer = monthly_return_updates(lines).writeStream.outputMode("update").foreachBatch(changelog_writer(output_dir))
    return start_query(writer, checkpoint_dir, available_now)


def stream_returns_and_quarantine(
    lines: DataFrame, output_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """``stream_monthly_returns`` together with the query that keeps the
    malformed lines it passes over, each with its own checkpoint."""
    return (
        stream_monthly_returns(lines, output_dir, f"{checkpoint_dir}/returns", available_now),
        stream_price_quarantine(lines, quarantine_dir, f"{checkpoint_dir}/quarantine", available_now),
    )


def price_quarantine_stream(lines: DataFrame) -> DataFrame:
    """Malformed data lines, each file line once however often it arrives."""
    classified = classify_price_lines(lines.select("file_name", "line_no", "line"))
    return (
        classified.filter(F.col("reason").isNotNull())
        .dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", "symbol", "line", "reason")
    )


def stream_price_quarantine(lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each malformed line to the quarantine table when it first arrives."""
    writer = price_quarantine_stream(lines).writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return start_query(writer, checkpoint_dir, available_now)


def stream_volatility(lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep every symbol's eligibility and rounded volatility current.

    Valid lines are grouped by symbol; the symbol's state holds its month
    endpoints (bounded by the calendar), so only symbols with new lines
    are recomputed in a micro-batch.
    """
    valid = valid_price_lines(lines.select("file_name", "line")).select(
        "symbol", F.unix_date("trade_date").alias("trade_day"), "adj_close"
    )
    updates = valid.groupBy("symbol").applyInPandasWithState(
        symbol_state.symbol_volatility,
        symbol_state.VOLATILITY_OUTPUT_SCHEMA,
        symbol_state.ENDPOINT_STATE_SCHEMA,
        "update",
        "NoTimeout",
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(changelog_writer(output_dir))
    return start_query(writer, checkpoint_dir, available_now)


def late_lines_dir(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}-late"


def _returns_and_late_lines(output_dir: str):
    write_returns, write_late = changelog_writer(output_dir), changelog_writer(late_lines_dir(output_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # written twice, computed once
        write_returns(batch.drop("late_lines"), batch_id)
        write_late(batch.select("symbol", "year_month", F.inline("late_lines")), batch_id)
        batch.unpersist()

    return write


def stream_watermarked_returns(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, lateness_days: int = 7, available_now: bool = True
) -> StreamingQuery:
    """Monthly returns under a per-symbol watermark of ``lateness_days``
    behind the latest trade day already received; lines for months that
    closed before the watermark are dropped and counted per month.  The
    dropped lines are written to ``late_lines_dir(output_dir)``."""
    valid = valid_price_lines(
        lines.filter(F.col("received_at").isNotNull()).select("file_name", "line_no", "line", "received_at")
    ).select(
        "symbol",
        "file_name",
        "line_no",
        F.unix_micros("received_at").alias("received_at"),
        F.unix_date("trade_date").alias("trade_day"),
        "adj_close",
    )
    updates = valid.groupBy("symbol").applyInPandasWithState(
        symbol_state.watermarked_returns(lateness_days),
        symbol_state.WATERMARK_OUTPUT_SCHEMA,
        symbol_state.WATERMARK_STATE_SCHEMA,
        "update",
        "NoTimeout",
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(_returns_and_late_lines(output_dir))
    return start_query(writer, checkpoint_dir, available_now)


def eligible_from_changelog(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current eligible symbols of a :func:`stream_volatility` changelog."""
    return current_rows(spark, output_dir, ["symbol"]).filter("eligible").select("symbol", "volatility")
