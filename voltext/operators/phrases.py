"""A positional index of a text collection, and phrase search on it.

The index has one row per token with the two tokens after it and its place in
its file, both counted across line ends.  So a phrase of up to three words is
one look-up, and no list of a frequent word is ever gone through for it.  The
index is stored in segments of some files each, sorted by words: equal words lie
together and compress well, and the tokens need no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltext.functions.text import TOKEN_PATTERN, tokens
from voltext.session import stored

WORDS = ("word", "next", "after")
INDEX_SCHEMA = "word string, next string, after string, file_name string, place bigint, line_no bigint, token_no bigint"
#: Lines of a file that are numbered together; a long file has many such blocks.
BLOCK_LINES = 20_000
#: Lines of a segment, about, so that a task sorts its tokens in memory.
SEGMENT_LINES = 100_000


def _following(heads: str, window) -> Column:
    """The first two tokens of the rows after this one, each of which has one at least."""
    return F.slice(F.flatten(F.collect_list(heads).over(window.rowsBetween(1, 2))), 1, 2)


def token_places(lines: DataFrame) -> DataFrame:
    """Every token with the two after it and its ``place`` in its file (from 1),
    as in ``INDEX_SCHEMA``.  Copies of a file line count once.

    Tokens are summed per block of lines first.  So the running sum over a
    whole file has one row per block, and no task numbers a long file alone.
    The text is shuffled once, by block.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    with_tokens = lines.where(F.col("line").rlike(TOKEN_PATTERN)).select("file_name", block, "line_no", "line")
    segments = lines.count() // SEGMENT_LINES + 1
    numbered = with_tokens.where("file_name IS NOT NULL AND block IS NOT NULL")
    split = numbered.repartition(segments, "file_name", "block").distinct().withColumn("words", tokens(F.col("line"))).drop("line")
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    above = F.sum(F.size("words")).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    placed = split.withColumn("head", F.slice("words", 1, 2)).select(
        "file_name", "block", "line_no", "words", F.coalesce(above, F.lit(0)).alias("above"), _following("head", in_block).alias("below")
    )
    head = F.slice(F.concat("words", "below"), 1, 2)
    sizes = placed.groupBy("file_name", "block").agg(F.sum(F.size("words")).alias("n"), F.min_by(head, "line_no").alias("head"))
    in_file = Window.partitionBy("file_name").orderBy("block")
    earlier = F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    blocks = sizes.select("file_name", "block", F.coalesce(earlier, F.lit(0)).alias("before"), _following("head", in_file).alias("later"))
    text = F.concat("words", "below", "later")
    coming = [F.slice(text, k, F.size("words")).alias(name) for k, name in enumerate(WORDS[1:], 2)]
    joined = placed.join(blocks, ["file_name", "block"]).select(
        "file_name", "line_no", (F.col("before") + F.col("above")).alias("before"), F.col("words").alias("word"), *coming
    )
    each = joined.select("file_name", "line_no", "before", F.posexplode(F.arrays_zip(*WORDS)).alias("i", "token"))
    token_no = (F.col("i") + 1).cast("bigint")
    return each.select("token.*", "file_name", (F.col("before") + token_no).alias("place"), "line_no", token_no.alias("token_no"))


def write_phrase_index(lines: DataFrame, index_dir: str) -> None:
    """Write the index of ``lines`` to ``index_dir``, which must be absent."""
    token_places(lines).sortWithinPartitions(*WORDS, "file_name", "place").write.option("compression", "zstd").parquet(index_dir)


def read_phrase_index(spark: SparkSession, index_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir)


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every occurrence of each text in the ``phrase`` column, overlapping ones
    too: ``phrase, file_name, line_no, token_no`` of its first token.

    Tokens match whole and exactly; the white space between them does not
    matter.  The phrases are stored first: Spark then knows their size, and
    need not shuffle the index to look up a short list.
    """
    wanted = stored(phrases.select(F.array_join(tokens(F.col("phrase")), " ").alias("phrase")).where("phrase != ''").distinct(), "phrases")
    wanted = wanted.withColumn("words", F.split("phrase", " "))
    found = []
    for n in range(1, len(WORDS) + 1):
        keys = list(WORDS[:n])
        short = wanted.where(F.size("words") == n).select("phrase", *[F.col("words")[k].alias(key) for k, key in enumerate(keys)])
        found.append(short.join(index, keys).select("phrase", "file_name", "line_no", "token_no"))
    long = wanted.where(F.size("words") > len(WORDS))
    if not long.isEmpty():
        found.append(_find_long_phrases(index, long))
    return reduce(DataFrame.unionByName, found)


def _find_long_phrases(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Occurrences of phrases of more than three words.  The rarest three words
    in a row lead to the places where a phrase may stand, and the index is then
    asked for all its words there."""
    keys = list(WORDS)
    at = wanted.select("phrase", "words", F.explode(F.sequence(F.lit(0), F.size("words") - len(WORDS))).alias("i"))
    parts = at.select("phrase", "i", *[F.get("words", F.col("i") + k).alias(key) for k, key in enumerate(keys)])
    known = index.join(parts.select(*keys).distinct(), keys, "left_semi")
    counts = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    rarest = parts.join(counts, keys).groupBy("phrase").agg(F.min(F.struct("n", "i", *keys)).alias("rarest"))
    starts = rarest.select("phrase", "rarest.i", *[f"rarest.{key}" for key in keys]).join(index.select(*keys, "file_name", "place"), keys)
    candidates = starts.select("phrase", "file_name", (F.col("place") - F.col("i")).alias("start"))
    asked = candidates.join(parts, "phrase").withColumn("place", F.col("start") + F.col("i"))
    found = asked.join(known, [*keys, "file_name", "place"]).groupBy("phrase", "file_name", "start")
    whole = found.agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("line_no", "token_no"), "i").alias("first"))
    complete = F.col("n") == F.size(F.split("phrase", " ")) - len(WORDS) + 1
    return whole.where(complete).select("phrase", "file_name", "first.line_no", "first.token_no")
