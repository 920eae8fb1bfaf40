"""Helpers the corpus operators share: row identity, Arrow batches of rows
and intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_DOC_ID = 2**63 - 1
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def identified_texts(docs: DataFrame) -> DataFrame:
    """One row per document with what the operators need of it.

    ``doc_order`` is the doc_id, with null placed after all others, and
    ``text_key`` tells apart rows that share a doc_id but not a text.  Rows
    equal in both are repeats of one row and get the same decisions.  All
    other columns are left behind, so their names cannot clash.
    """
    text = text_or_empty()
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)).alias("doc_order"),
        F.xxhash64(text).alias("text_key"),
        text.cast("binary").alias("text"),
    )


def doc_id_of_order() -> Column:
    return F.nullif(F.col("doc_order"), F.lit(NO_DOC_ID)).alias("doc_id")


def in_fold(doc_id: Column, remainder: int, parts: int) -> Column:
    """Whether crc32(doc_id as text) leaves this remainder; a null doc_id
    counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == remainder


def unused_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name."""
    taken = {name.lower() for name in docs.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def rows_of(batches: Iterable[pa.RecordBatch], *names: str, step: int = 256) -> Iterator[tuple]:
    """The named columns row by row, turned into Python values a few rows at
    a time so that a batch of long texts is never held twice."""
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            yield from zip(*(part.column(name).to_pylist() for name in names))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    chunk: list[tuple] = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == size:
            yield _batch(chunk, schema)
            chunk = []
    if chunk:
        yield _batch(chunk, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema
    )
