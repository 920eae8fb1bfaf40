"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltext.functions.text import tokens
from voltext.streaming.prices import changelog_writer, start_query

TEXT_LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_text_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Text lines arriving as Parquet files in ``source_dir``."""
    return spark.readStream.schema(TEXT_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming word counts; a file line seen before, in any earlier batch,
    is not counted again (the seen keys live in the state store)."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    return distinct.select(F.explode(tokens(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def stream_word_count(lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the running count of every word current; each micro-batch writes
    the words whose counts changed."""
    writer = word_count_updates(lines).writeStream.outputMode("update").foreachBatch(changelog_writer(output_dir))
    return start_query(writer, checkpoint_dir, available_now)
