"""Stored tables that are loaded once and then kept current batch by batch.

``load_price_table`` writes the typed daily price table from price lines in
one pass.  ``merge_price_batch`` folds newly arrived lines into an upserted
table: the batch's prices are first added to a history folder beside it, which
keeps replaced prices too, and the trade months that the batch touches are then
rebuilt from that history.  The winner of a day is a maximum over
``(received_at, adj_close)``, which is commutative and idempotent, so any split
into batches and any repetition of a batch give the same table.  Repeating a
batch whose merge was stopped mends whatever the stop left behind.
``price_table_as_of`` reads the table as it stood at an earlier time.

``merge_word_counts`` keeps a word-count table plus the ledger of files
already counted.  Each merge publishes a new snapshot folder holding both,
in one rename, so the counts and the ledger never disagree, and a stopped
merge leaves only a hidden attempt folder behind.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltext.operators import words
from voltext.operators.splits import split_adjusted
from voltext.session import reliable_checkpoint, scratch_path
from voltext.sources import prices as price_source
from voltext.sources.lines import distinct_lines
from voltext.sources.sinks import hadoop_path, attempt_path, publish, require_absent

PRICE_TABLE_COLUMNS = ("symbol", "trade_date", "adj_close", "n_lines", "last_received_at")
UPSERT_COLUMNS = ("symbol", "trade_date", "adj_close", "received_at")
MONTH_PARTITION = "trade_month"
# Stored schemas, partition column included, so reading a table never
# depends on inferring the partition column's type from folder names.
PRICE_TABLE_SCHEMA = (
    "symbol string, trade_date date, adj_close double, n_lines bigint, last_received_at timestamp, trade_month string"
)
UPSERT_SCHEMA = "symbol string, trade_date date, adj_close double, received_at timestamp, trade_month string"
SPLIT_ADJUSTED_SCHEMA = "symbol string, trade_date date, adj_close double, factor double, trade_month string"
HISTORY_SCHEMA = f"{UPSERT_SCHEMA}, batch_id string"
SNAPSHOT_PREFIX = "snapshot="


def _month(col: F.Column) -> F.Column:
    return F.date_format(col, "yyyy-MM")


def _by_month(df: DataFrame) -> DataFrame:
    """Add the month partition column and range-partition on it and the
    symbol, so each task writes one contiguous run of months and the table
    gets a few files per month instead of one per task and month."""
    return df.withColumn(MONTH_PARTITION, _month(F.col("trade_date"))).repartitionByRange(MONTH_PARTITION, "symbol")


# --- one-pass load -------------------------------------------------------------


def price_table(lines: DataFrame) -> DataFrame:
    """Typed daily prices with their provenance: ``symbol, trade_date,
    adj_close`` (the largest valid price of the day), ``n_lines`` (distinct
    valid file lines behind it) and ``last_received_at``.

    One shuffle on ``(symbol, trade_date)`` serves both aggregations: a file
    line always parses to the same day, so removing its copies and
    collapsing the day can share the partitioning.
    """
    valid = price_source.valid_price_lines(lines.select("file_name", "line_no", "line", "received_at"))
    per_line = (
        valid.repartition("symbol", "trade_date")
        .groupBy("symbol", "trade_date", "file_name", "line_no")
        .agg(F.max("adj_close").alias("adj_close"), F.max("received_at").alias("received_at"))
    )
    return per_line.groupBy("symbol", "trade_date").agg(
        F.max("adj_close").alias("adj_close"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("received_at").alias("last_received_at"),
    )


def load_price_table(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write the whole typed price table to ``table_dir`` (partitioned by
    trade month) and the malformed data lines to ``quarantine_dir``.  Both
    folders must be absent; each is published only when complete."""
    _publish_prices(spark, price_table(lines), lines, table_dir, quarantine_dir)


def write_split_adjusted(spark: SparkSession, lines: DataFrame, events: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write the daily prices, corrected for the splits of ``events`` that they
    lack, and the malformed data lines, both as ``load_price_table`` does."""
    # Read for the jumps around splits and again for the correction.
    prices = reliable_checkpoint(price_source.read_prices(lines))
    _publish_prices(spark, split_adjusted(prices, events), lines, table_dir, quarantine_dir)


def _publish_prices(spark: SparkSession, prices: DataFrame, lines: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    require_absent(spark, table_dir, quarantine_dir)
    attempt = attempt_path(table_dir)
    _by_month(prices).write.partitionBy(MONTH_PARTITION).parquet(attempt)
    quarantine_attempt = attempt_path(quarantine_dir)
    price_source.price_line_quarantine(distinct_lines(lines.select("file_name", "line_no", "line"))).write.parquet(quarantine_attempt)
    publish(spark, attempt, table_dir)
    publish(spark, quarantine_attempt, quarantine_dir)


def read_price_table(spark: SparkSession, table_dir: str, columns: tuple[str, ...] = PRICE_TABLE_COLUMNS) -> DataFrame:
    """A stored price table without its partition column."""
    return spark.read.schema(PRICE_TABLE_SCHEMA).parquet(table_dir).select(*columns)


def price_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``price_lines`` of ``tables_dir`` into a fresh price table under
    the shared checkpoint folder and return the stored table."""
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/price_lines.parquet")
    table_dir = scratch_path(spark, "price-table")
    load_price_table(spark, lines, table_dir, f"{table_dir}-quarantine")
    return read_price_table(spark, table_dir)


def split_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prices of ``tables_dir``, corrected by its ``split_events``,
    to a fresh table under the shared checkpoint folder and return it."""
    lines, events = (spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") for name in ("price_lines", "split_events"))
    table_dir = scratch_path(spark, "split-adjusted")
    write_split_adjusted(spark, lines, events, table_dir, f"{table_dir}-quarantine")
    return spark.read.schema(SPLIT_ADJUSTED_SCHEMA).parquet(table_dir).drop(MONTH_PARTITION)


# --- batch upsert ------------------------------------------------------------


def arrived_prices(lines: DataFrame) -> DataFrame:
    """Per symbol, day and arrival time the largest valid price: ``symbol,
    trade_date, adj_close, received_at``."""
    valid = price_source.valid_price_lines(lines.select("file_name", "line", "received_at"))
    largest = valid.groupBy("symbol", "trade_date", "received_at").agg(F.max("adj_close").alias("adj_close"))
    return largest.select(*UPSERT_COLUMNS)


def _winners(rows: DataFrame) -> DataFrame:
    """Per symbol and day the price that arrived last.  A NULL arrival time is
    older than any time; on equal times the larger price wins."""
    # Struct order puts a NULL field first, so the maximum of
    # (received_at, adj_close) is the latest line, then the largest price.
    best = F.max(F.struct("received_at", "adj_close")).alias("best")
    return rows.groupBy("symbol", "trade_date").agg(best).select(
        "symbol", "trade_date", F.col("best.adj_close").alias("adj_close"), F.col("best.received_at").alias("received_at")
    )


def history_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}-history"


def _overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df``, replacing only the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def merge_price_batch(spark: SparkSession, batch_lines: DataFrame, table_dir: str, quarantine_dir: str, batch_id: str) -> None:
    """Merge one batch of arrived price lines into the table at ``table_dir``
    by ``(symbol, trade_date)``.

    Only the trade months present in the batch are read and rewritten, from
    the history of all batches in ``history_path(table_dir)``.  The batch's
    malformed data lines are written to ``quarantine_dir/batch_id=<batch_id>``.
    Both replace an earlier copy of the same batch, so merging a batch twice
    changes nothing.  If a merge is stopped, its months may be missing from the
    table until the batch is merged again; the history loses nothing of other
    batches.
    """
    arrived = reliable_checkpoint(_by_month(arrived_prices(batch_lines)))
    quarantine = price_source.price_line_quarantine(distinct_lines(batch_lines.select("file_name", "line_no", "line")))
    quarantine.write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/batch_id={batch_id}")
    # The touched months are bounded by the calendar (a few hundred values),
    # so they can drive partition pruning of the history.
    months = [r[0] for r in arrived.select(MONTH_PARTITION).distinct().collect()]
    if not months:
        return
    _overwrite_partitions(arrived.withColumn("batch_id", F.lit(batch_id)), history_path(table_dir), MONTH_PARTITION, "batch_id")
    merged = _winners(_price_history(spark, table_dir).filter(F.col(MONTH_PARTITION).isin(months)))
    _overwrite_partitions(_by_month(merged), table_dir, MONTH_PARTITION)


def _price_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path(table_dir))


def price_table_as_of(spark: SparkSession, table_dir: str, as_of: dt.datetime | str) -> DataFrame:
    """The upserted price table as it stood at the arrival time ``as_of``:
    prices that arrived later are left out, replaced ones are back.  Lines
    without an arrival time count as older than any time."""
    known = F.col("received_at").isNull() | (F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    return _winners(_price_history(spark, table_dir).filter(known))


def read_upserted_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(UPSERT_SCHEMA).parquet(table_dir).select(*UPSERT_COLUMNS)


# --- word-count table ----------------------------------------------------------


def _snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    hpath, fs = hadoop_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if re.fullmatch(rf"{SNAPSHOT_PREFIX}\d{{8}}", n))


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest published snapshot of a word-count table."""
    found = _snapshots(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{found[-1]}" if found else None


def merge_word_counts(spark: SparkSession, batch_lines: DataFrame, table_dir: str) -> str:
    """Add the counts of the batch's not yet counted files to the word-count
    table at ``table_dir`` and publish the next snapshot; returns its folder.

    ``batch_lines`` holds whole files (``file_name, line_no, line``); copies
    of a file line count once, and a file already in the ledger is skipped
    whether it comes again in a later batch or twice in this one.
    """
    current = latest_snapshot(spark, table_dir)
    lines = distinct_lines(batch_lines.select("file_name", "line_no", "line"))
    if current is not None:
        merged_files = spark.read.parquet(f"{current}/files")
        lines = lines.join(merged_files, "file_name", "left_anti")
    counts = words.word_count(words.words(lines))
    new_files = lines.select("file_name").distinct()
    if current is not None:
        counts = (
            spark.read.parquet(f"{current}/counts")
            .unionByName(counts)
            .groupBy("word")
            .agg(F.sum("n").cast("bigint").alias("n"))
        )
        new_files = spark.read.parquet(f"{current}/files").unionByName(new_files)
    number = int(current.rsplit("=", 1)[1]) + 1 if current else 1
    final = f"{table_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{number:08d}"
    attempt = attempt_path(final)
    counts.write.parquet(f"{attempt}/counts")
    new_files.write.parquet(f"{attempt}/files")
    publish(spark, attempt, final)
    return final


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest word-count snapshot as ``word, n``; empty before the first
    merge."""
    current = latest_snapshot(spark, table_dir)
    if current is None:
        return spark.createDataFrame([], "word string, n bigint")
    return spark.read.parquet(f"{current}/counts").select("word", "n")
