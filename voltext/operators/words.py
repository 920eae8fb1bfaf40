"""Word counting over text collections.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; nothing else is stripped, so case,
punctuation and Unicode form are kept.  Every count is a grouped aggregate
with a map-side partial step, so a very frequent word collapses inside each
task before the shuffle instead of flooding one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltext.functions import kernels
from voltext.functions.text import fold_case, tokens
from voltext.sources.lines import distinct_lines

DEFAULT_TOP = 100


def tokenize(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per token occurrence: the input's other columns, ``token_no``
    (1-based position in its line) and ``word``.  Empty and blank lines give
    no rows."""
    others = [c for c in lines.columns if c != column]
    return lines.select(*others, F.posexplode(tokens(F.col(column))).alias("token_no", "word")).withColumn(
        "token_no", (F.col("token_no") + 1).cast("bigint")
    )


def line_tokens(lines: DataFrame) -> DataFrame:
    """``tokenize`` over a line table after keeping one copy of each file
    line: ``file_name, line_no, token_no, word``."""
    return tokenize(distinct_lines(lines.select("file_name", "line_no", "line")))


def words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Just the ``word`` of every token occurrence (no positions)."""
    return lines.select(F.explode(tokens(F.col(column))).alias("word"))


def word_count(tokens_df: DataFrame) -> DataFrame:
    """Occurrences of every distinct word: ``word, n``."""
    return tokens_df.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_casefold(tokens_df: DataFrame) -> DataFrame:
    """Occurrences of every word after the context-free lower-case mapping."""
    return tokens_df.groupBy(fold_case(F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def word_count_per_file(tokens_df: DataFrame) -> DataFrame:
    """Occurrences of every word within each file: ``file_name, word, n``."""
    return tokens_df.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The k most frequent words (``rank, word, n``), ties by word in
    code-point order.  Plans as a per-partition top-k, never a full sort."""
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word"))).cast("bigint")
    return top.select(rank.alias("rank"), "word", "n")


def document_frequency(tokens_df: DataFrame) -> DataFrame:
    """Per word the number of files it occurs in and its total occurrences:
    ``word, n_files, n``.  Counting per (file, word) first avoids a
    distinct-count expansion and keeps a hot word's rows small."""
    per_file = word_count_per_file(tokens_df)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n"))


def file_token_stats(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, blank lines, tokens, distinct words and the
    most tokens on one line.  ``lines`` must hold one row per file line."""
    per_line = lines.select("file_name", F.size(tokens(F.col("line"))).alias("n_tok"))
    line_stats = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("n_tok") == 0, 1)).alias("n_blank_lines"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.max("n_tok").cast("bigint").alias("max_line_tokens"),
    )
    file_words = lines.select("file_name", F.explode(tokens(F.col("line"))).alias("word")).distinct()
    word_stats = file_words.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_words"))
    return line_stats.join(word_stats, "file_name", "left").select(
        "file_name",
        "n_lines",
        "n_blank_lines",
        "n_tokens",
        F.coalesce(F.col("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
        "max_line_tokens",
    )


def distinct_words(counts: DataFrame) -> DataFrame:
    """One row: ``n_tokens`` (sum of counts) and ``n_words`` (distinct words)."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
    )


def approx_distinct_words(tokens_df: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """One-pass HyperLogLog++ estimate of the number of distinct words:
    ``n_words`` (double).  The sketch per task is a few tens of kilobytes."""
    return tokens_df.agg(F.approx_count_distinct("word", rsd=relative_sd).cast("double").alias("n_words"))


def approx_top_words(tokens_df: DataFrame, k: int = DEFAULT_TOP, capacity: int = 20_000) -> DataFrame:
    """Approximate k most frequent words with bounded memory per task.

    Every partition keeps a Misra-Gries summary of ``capacity`` counters;
    the summaries (at most ``capacity`` rows per partition) are summed per
    word and the k largest kept.  Each ``n_est`` undercounts by at most
    T / (capacity + 1) for T tokens in total.
    """
    summaries = tokens_df.select("word").mapInPandas(kernels.misra_gries(capacity), "word string, n long")
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), F.col("word")).limit(k).select("word", F.col("n_est").cast("bigint"))
