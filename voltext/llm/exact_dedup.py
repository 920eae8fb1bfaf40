"""Exact deduplication by a tree-merge of sorted digest runs.

Every input partition is one run of text digests.  In each round, ``fan_in``
neighbouring runs exchange their rows by digest and are merged into one; the
last round merges what is left.  A merged entry keeps the smallest document
id and the number of rows behind it.  The smallest id is a struct, which
Spark aggregates by merging sorted rows, on both sides of the exchange: a
text with very many copies is one row per run before anything is shuffled.

Texts are equal when they are identical after each run of ASCII white space
became one space; null counts as empty.  Equality is the full SHA-256 digest
together with the length in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import WHITE_SPACE, text_or_empty, unused_name
from voltext.session import stored


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest and length of each normalized text, and a row number
    that tells repeated rows apart."""
    text = F.regexp_replace(text_or_empty(), WHITE_SPACE, " ")
    return docs.select(
        F.col("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def merge_digest_runs(digests: DataFrame, fan_in: int = 32, rounds: int = 2) -> DataFrame:
    """One row per distinct text: digest, n_bytes, first (the row that stays,
    a null doc_id coming last) and group_size."""
    runs = digests.select(
        "digest",
        "n_bytes",
        F.spark_partition_id().alias("run"),
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_no").alias("first"),
        F.lit(1).cast("long").alias("group_size"),
    )
    merged = [F.min("first").alias("first"), F.sum("group_size").alias("group_size")]
    for _ in range(rounds):
        next_run = F.floor(F.col("run") / fan_in).cast("int").alias("run")
        runs = runs.groupBy("digest", "n_bytes", next_run).agg(*merged)
    return runs.groupBy("digest", "n_bytes").agg(*merged)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id (the smallest doc_id with an
    equal text), group_size, kept and text_sha256.

    Exactly one row of a group is kept, also when whole rows repeat.  Rows
    without a doc_id are kept only if no equal text has one.  An empty table
    gives an empty result.
    """
    digests = stored(text_digests(docs), "text-digests")
    # Stored, so that the join can split the copies of a very frequent text.
    groups = stored(merge_digest_runs(digests).where("group_size > 1"), "copied-texts")
    single = F.col("group_size").isNull()
    return digests.join(groups, ["digest", "n_bytes"], "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (single | (F.col("first.row_no") == F.col("row_no"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without the copies of a text: the row with the smallest
    doc_id stays, unchanged, with all its columns."""
    keys = [unused_name(docs, name) for name in ("digest", "n_bytes", "id_text")]
    id_text = lambda doc_id: F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    survivors = merge_digest_runs(text_digests(docs)).select(
        F.col("digest").alias(keys[0]), F.col("n_bytes").alias(keys[1]), id_text("first.doc_id").alias(keys[2])
    )
    text = F.regexp_replace(text_or_empty(), WHITE_SPACE, " ")
    own = (F.unhex(F.sha2(text, 256)), F.octet_length(text), id_text("doc_id"))
    # A repeated row has the surviving doc_id too; one of the repeats stays.  Both
    # steps use the same keys, so the texts are shuffled once.
    return docs.withColumns(dict(zip(keys, own))).join(survivors, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
