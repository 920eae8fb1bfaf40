"""Text sinks and the folder protocol the batch jobs use.

Every job output is written to a fresh attempt folder next to its final
location, gets a completion marker as its last file, and is then renamed into
place.  A folder without the marker is not taken for a result.  A run that stops midway
leaves only an attempt folder whose name starts with ``_``, which Spark's
readers skip and later runs ignore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


COMPLETE = "_COMPLETE"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise if any output folder already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def completed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a published output.  A folder without the
    completion marker is a partial one: it is renamed to a hidden folder
    beside ``path``, which readers skip, so that the output can be written."""
    if path_exists(spark, f"{path}/{COMPLETE}"):
        return True
    if path_exists(spark, path):
        set_aside(spark, path)
    return False


def set_aside(spark: SparkSession, path: str) -> None:
    src, fs = hadoop_path(spark, path)
    aside = attempt_path(path)
    if not fs.rename(src, hadoop_path(spark, aside)[0]):
        raise OSError(f"could not set aside {path}")


def attempt_path(final_path: str) -> str:
    """A fresh hidden attempt folder beside ``final_path``."""
    parent, _, name = final_path.rstrip("/").rpartition("/")
    return f"{parent}/_attempt-{name}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, attempt: str, final_path: str) -> None:
    """Move a completed attempt folder to its final location in one rename.

    Fails when the final folder appeared meanwhile, so two runs cannot both
    publish the same output.
    """
    src, fs = hadoop_path(spark, attempt)
    dst, _ = hadoop_path(spark, final_path)
    if fs.exists(dst):
        raise FileExistsError(f"output folder already exists: {final_path}")
    fs.create(hadoop_path(spark, f"{attempt}/{COMPLETE}")[0]).close()
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {attempt} as {final_path}")


def key_value_lines(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """``key<TAB>value`` text lines; a NULL value is written as an empty field
    rather than dropping the tab."""
    return df.select(
        key.alias("_key"),
        F.concat(key, F.lit("\t"), F.coalesce(value, F.lit(""))).alias("value"),
    )


def write_key_values(df: DataFrame, path: str, key: Column, value: Column, partitions: int | None = None) -> None:
    """Write ``key<TAB>value`` part files, each sorted by key.

    ``df`` must already hold each key in one partition (the output of a
    grouped aggregate on that key does), so no extra shuffle is needed;
    pass ``partitions`` to redistribute by key explicitly.  Fails if
    ``path`` exists.
    """
    lines = key_value_lines(df, key, value)
    if partitions:
        lines = lines.repartition(partitions, "_key")
    lines.sortWithinPartitions("_key").select("value").write.mode("errorifexists").text(path)


def write_single_text_file(lines: DataFrame, path: str, order: str = "line_no") -> None:
    """Write a small ordered set of lines as one text file (one part file in
    ``path``).  Only for outputs of bounded size, such as a report."""
    lines.repartition(1).sortWithinPartitions(order).select(F.col("line").alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a single-file text output as ``line_no, line`` in file
    order.  The file is one split, so its rows arrive in order."""
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("_order"), F.col("value").alias("line"))
    return raw.select(
        F.row_number().over(Window.orderBy("_order")).cast("bigint").alias("line_no"), "line"
    )
