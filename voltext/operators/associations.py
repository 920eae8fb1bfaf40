"""What characterises a file or follows a word more often than chance: words
weighted by how rare they are elsewhere, and neighbouring words whose counts
depart from independence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltext.functions.text import tokens
from voltext.session import stored

DEFAULT_RANKS = 10
#: Chi-squared with one degree of freedom exceeds this once in a thousand times.
SIGNIFICANT = 10.83


def _first_ranks(scored: DataFrame, key: str, word: str, decimals: int, k: int) -> DataFrame:
    """The k best rows of each key; scores equal after rounding go by word."""
    order = Window.partitionBy(key).orderBy(F.round("score", decimals).desc(), word)
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)


def file_keywords(per_file: DataFrame, k: int = DEFAULT_RANKS) -> DataFrame:
    """The k words that set each file apart: ``file_name, rank, word, n, score``.

    ``per_file`` has one row per file and word with its count n.  The score is
    n * ln(N / df), where df of the N files hold the word.
    """
    # Stored, because the counts are read for N, for df and for the scores.
    per_file = stored(per_file, "file-words")
    n_files = per_file.select("file_name").distinct().count()
    frequency = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.col("n") * F.log(F.lit(float(n_files)) / F.col("df"))
    scored = per_file.join(frequency, "word").select("file_name", "word", "n", score.alias("score"))
    return _first_ranks(scored, "file_name", "word", 9, k).select("file_name", "rank", "word", "n", "score")


def neighbour_counts(lines: DataFrame) -> DataFrame:
    """How often each word follows another within a line: ``word, next_word,
    n``.  ``lines`` must hold one row per file line."""
    in_line = lines.select(tokens(F.col("line")).alias("t")).where(F.size("t") > 1)
    pairs = F.arrays_zip(
        F.slice("t", F.lit(1), F.size("t") - 1).alias("word"), F.slice("t", F.lit(2), F.size("t") - 1).alias("next_word")
    )
    return in_line.select(F.inline(pairs)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))


def _log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the log-likelihood ratio of a two-by-two table against the
    product of its margins."""

    def cell(observed: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / total
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    return 2 * (
        cell(both, first, second)
        + cell(first - both, first, total - second)
        + cell(second - both, total - first, second)
        + cell(total - first - second + both, total - first, total - second)
    )


def word_associations(pairs: DataFrame, k: int = DEFAULT_RANKS) -> DataFrame:
    """For every word the k words that follow it most surely more often than
    chance: ``word, rank, next_word, n, score``, from ``neighbour_counts``.

    Only pairs seen twice or more, more often than expected and with a
    significant score are kept.  Every count is an aggregate of the pair
    counts, so a frequent word is one row per different neighbour.
    """
    # Stored, because the counts are read for the total, both margins and the scores.
    pairs = stored(pairs, "neighbours")
    total = F.lit(pairs.agg(F.sum("n")).first()[0] or 0)
    first = pairs.groupBy("word").agg(F.sum("n").alias("n_first"))
    second = pairs.groupBy("next_word").agg(F.sum("n").alias("n_second"))
    counted = pairs.where("n >= 2").join(first, "word").join(second, "next_word")
    more = F.col("n") > F.col("n_first").cast("double") * F.col("n_second") / total
    score = _log_likelihood(F.col("n"), F.col("n_first"), F.col("n_second"), total)
    scored = counted.where(more).select("word", "next_word", "n", score.alias("score")).where(F.col("score") >= SIGNIFICANT)
    return _first_ranks(scored, "word", "next_word", 6, k).select("word", "rank", "next_word", "n", "score")
