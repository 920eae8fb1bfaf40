"""Line sources: raw text files on any Hadoop-compatible file system, or a
table that already holds one row per line.

Both produce the same ``Lines`` shape, ``file_name string, line_no bigint,
line string``, so every parser downstream works on either.  A line table
may repeat a row (the same ``file_name`` and ``line_no``); parsers that count
lines remove such copies, parsers that take maxima or minima need not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "line_no", "line")


def decoded_file_name() -> F.Column:
    """Base name of the file a row was read from.

    Spark reports ``_metadata.file_name`` URL-encoded (a space reads as
    ``%20``) but leaves ``+`` alone, so protect ``+`` before decoding.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Scan every text file under ``path`` line by line.

    Returns ``file_name, line_no, line``.  ``file_name`` is the decoded base
    name of the file.  Spark's text reader splits large files across tasks
    and does not expose byte offsets, so ``line_no`` is NULL here; tables
    that carry line numbers come through :func:`read_line_table`.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path).select(
        decoded_file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_line_table(spark: SparkSession, path: str, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Read a Parquet table of lines, keeping only ``columns`` so the scan
    prunes everything else."""
    return spark.read.parquet(path).select(*columns)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per file line.

    Rows with equal file and line number are equal in every column, so whole
    rows can be compared.  That plans a hash aggregate, where picking a row
    per key would sort all lines, and copies collapse before the shuffle.
    """
    return lines.distinct()
