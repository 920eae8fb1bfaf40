"""Vocabulary of file sets from small mergeable summaries, one per file.

A theta sketch keeps the smallest hashes of a file's words.  Sketches of files
merge into the sketch of any set of files, and two sets can be compared, all
without reading text again.  Up to ``2 ** PRECISION`` different words a sketch is
exact; beyond that, estimates have a standard error of about 0.3% of the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 17


def file_sketches(tokens_df: DataFrame) -> DataFrame:
    """One summary of the different words of each file: ``file_name, sketch``."""
    return tokens_df.groupBy("file_name").agg(F.theta_sketch_agg("word", PRECISION).alias("sketch"))


def folder(file_name: Column) -> Column:
    """The path before the first slash; empty text without one."""
    return F.when(F.contains(file_name, F.lit("/")), F.substring_index(file_name, "/", 1)).otherwise("")


def vocabulary_overlap(sketches: DataFrame, group: Column | None = None) -> DataFrame:
    """Estimated numbers of different words that each pair of folders has in
    all, in common and alone: ``folder_a, folder_b, n_union, n_common,
    n_only_a, n_only_b``.  ``group`` may name other sets of files."""
    name = folder(F.col("file_name")) if group is None else group
    merged = sketches.groupBy(name.alias("folder")).agg(F.theta_union_agg("sketch", PRECISION).alias("sketch"))
    a, b = (merged.select(F.col("folder").alias(f"folder_{s}"), F.col("sketch").alias(s)) for s in "ab")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("folder_a") < F.col("folder_b")).select(
        "folder_a",
        "folder_b",
        size(F.theta_union("a", "b", PRECISION)).alias("n_union"),
        size(F.theta_intersection("a", "b")).alias("n_common"),
        size(F.theta_difference("a", "b")).alias("n_only_a"),
        size(F.theta_difference("b", "a")).alias("n_only_b"),
    )
