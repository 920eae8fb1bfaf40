"""A word-count table of a text collection whose files come and go.

Every merge publishes the next snapshot in one rename.  A snapshot holds the
collection's word counts, the ledger of arrived files with whether each one
counts, the latest change of every file, and the per-file counts of the files
that arrived with this merge.  Per-file counts never change, so taking a file
out or putting it back means reading its own counts again, never its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltext.operators import words
from voltext.plans.tables import SNAPSHOT_PREFIX, latest_snapshot
from voltext.sources.lines import distinct_lines
from voltext.sources.sinks import attempt_path, publish

WITHDRAWN = "withdrawn"
SCHEMAS = {
    "counts": "word string, n bigint",
    "files": "file_name string, counted boolean",
    "changes": "file_name string, change_no bigint, change string",
    "file_counts": "file_name string, word string, n bigint",
}


def _part(spark: SparkSession, snapshots: list[str], name: str) -> DataFrame:
    if not snapshots:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*(f"{snapshot}/{name}" for snapshot in snapshots))


def merge_collection(spark: SparkSession, table_dir: str, lines: DataFrame | None = None, changes: DataFrame | None = None) -> str:
    """Merge arrived files and changes into the table; returns its new snapshot.

    ``lines`` holds whole files (``file_name, line_no, line``) and ``changes``
    rows of ``change_no, file_name, change``.  The change with the highest
    number decides whether a file counts, also when it came before the file.
    Files and changes that were merged before alter nothing, so batches may
    come in any order and more than once.
    """
    current = latest_snapshot(spark, table_dir)
    number = int(current.rsplit("=", 1)[1]) if current else 0
    path = lambda n: f"{table_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{n:08d}"
    newest, every = [path(number)] if number else [], [path(n) for n in range(1, number + 1)]
    attempt = attempt_path(path(number + 1))

    files = _part(spark, newest, "files")
    known = _part(spark, newest, "changes")
    if changes is not None:
        known = known.unionByName(changes.select("file_name", F.col("change_no").cast("bigint"), "change"))
    latest = known.groupBy("file_name").agg(F.max(F.struct("change_no", "change")).alias("last"))
    latest.select("file_name", "last.*").write.parquet(f"{attempt}/changes")

    if lines is None:
        lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    arrived = distinct_lines(lines.select("file_name", "line_no", "line")).join(files, "file_name", "left_anti")
    words.word_count_per_file(words.tokenize(arrived)).write.parquet(f"{attempt}/file_counts")

    before = files.unionByName(arrived.select("file_name", F.lit(False).alias("counted")).distinct())
    counts_now = F.coalesce(F.col("change") != WITHDRAWN, F.lit(True))
    states = before.join(_part(spark, [attempt], "changes"), "file_name", "left").select(
        "file_name", counts_now.alias("counted"), (counts_now.cast("int") - F.col("counted").cast("int")).alias("step")
    )
    states.write.parquet(f"{attempt}/files")

    # Only files that enter or leave the collection touch the counts.
    moved = spark.read.parquet(f"{attempt}/files").where("step != 0").select("file_name", "step")
    moves = _part(spark, [*every, attempt], "file_counts").join(moved, "file_name")
    merged = _part(spark, newest, "counts").unionByName(moves.select("word", (F.col("n") * F.col("step")).alias("n")))
    merged.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").write.parquet(f"{attempt}/counts")
    publish(spark, attempt, path(number + 1))
    return path(number + 1)


def read_collection_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every word over the files that are in the collection:
    ``word, n``; empty before the first merge."""
    current = latest_snapshot(spark, table_dir)
    return _part(spark, [current] if current else [], "counts")
