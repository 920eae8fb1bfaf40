"""Line deduplication that returns keep bitmaps instead of texts.

Each document's distinct line keys are range-partitioned by (key, document)
and sorted, so that a task streams the documents of a key in order and knows
the first one.  A very frequent key spans several partitions; only its first
document can be unknown to a later task.  Every task therefore reports the
first document of its first and last key, at most two rows, and rows of a
task's first key are settled against that small table.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import batches_of, doc_id_of_order, identified_texts, rows_of
from voltext.session import stored

ASCII_SPACE = b" \t\n\x0b\x0c\r"
SORT_KEYS = ["line_key", "doc_order", "text_key"]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit key of a line, stripped and in ASCII lower case, or None
    if fewer than ``min_chars`` code points are left."""
    line = line.strip(ASCII_SPACE).lower()
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def _document_lines(min_chars: int):
    schema = pa.schema(
        [
            ("line_key", pa.binary()),
            ("doc_order", pa.int64()),
            ("text_key", pa.int64()),
            ("n_lines", pa.int32()),
            ("positions", pa.list_(pa.int32())),
        ]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_order, text_key, text in rows_of(batches, "doc_order", "text_key", "text"):
            lines = text.split(b"\n")
            places: dict[bytes, list[int]] = {}
            for position, line in enumerate(lines):
                key = line_key(line, min_chars)
                if key is not None:
                    places.setdefault(key, []).append(position)
            for key, positions in places.items():
                yield key, doc_order, text_key, len(lines), positions

    return lambda batches: batches_of(rows(batches), schema)


def _stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows: settled repeats (no line_key), rows of the first key
    (with line_key, still open) and the reports (with first_doc)."""
    schema = pa.schema(
        [
            ("line_key", pa.binary()),
            ("first_doc", pa.int64()),
            ("doc_order", pa.int64()),
            ("text_key", pa.int64()),
            ("n_lines", pa.int32()),
            ("positions", pa.list_(pa.int32())),
        ]
    )

    def rows() -> Iterator[tuple]:
        head = key = first = None
        for line, doc_order, text_key, n_lines, positions in rows_of(
            batches, "line_key", "doc_order", "text_key", "n_lines", "positions", step=5000
        ):
            if line != key:
                if head is None:
                    head = line
                    yield head, doc_order, None, None, None, None
                key, first = line, doc_order
            if key == head:
                yield key, None, doc_order, text_key, n_lines, positions
            elif doc_order != first:
                yield None, None, doc_order, text_key, n_lines, positions
        if key != head:
            yield key, first, None, None, None, None

    return batches_of(rows(), schema)


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("doc_order", pa.int64()),
            ("text_key", pa.int64()),
            ("n_dropped", pa.int64()),
            ("keep_bitmap", pa.binary()),
        ]
    )

    def rows() -> Iterator[tuple]:
        for doc_order, text_key, n_lines, positions in rows_of(
            batches, "doc_order", "text_key", "n_lines", "positions"
        ):
            keep = np.ones(n_lines, bool)
            keep[positions] = False
            yield doc_order, text_key, int(n_lines - keep.sum()), zlib.compress(np.packbits(keep).tobytes())

    return batches_of(rows(), schema)


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    A line goes if its key (stripped of ASCII white space, A-Z lower-cased,
    ``min_chars`` code points or more) also stands in a document with a
    smaller doc_id.  Returns doc_order and text_key (see ``identified_texts``),
    n_dropped and keep_bitmap: zlib-compressed bits, one per line, first line
    in the highest bit.  Documents that keep every line have no row.
    """
    texts = identified_texts(docs)
    lines = texts.mapInArrow(
        _document_lines(min_chars),
        "line_key binary, doc_order long, text_key long, n_lines int, positions array<int>",
    )
    streamed = (
        lines.repartitionByRange(*SORT_KEYS)
        .sortWithinPartitions(*SORT_KEYS)
        .mapInArrow(
            _stream_repeats,
            "line_key binary, first_doc long, doc_order long, text_key long, n_lines int, positions array<int>",
        )
    )
    streamed = stored(streamed, "line-repeats")
    reports = streamed.where("first_doc IS NOT NULL").groupBy("line_key").agg(F.min("first_doc").alias("first"))
    repeat = ["doc_order", "text_key", "n_lines", "positions"]
    settled = streamed.where("line_key IS NULL").select(*repeat)
    # Two reports per task at most, so this side stays small at any scale.
    opened = (
        streamed.where("line_key IS NOT NULL AND first_doc IS NULL")
        .drop("first_doc")
        .join(F.broadcast(reports), "line_key")
        .where("first < doc_order")
        .select(*repeat)
    )
    return (
        settled.unionByName(opened)
        .groupBy("doc_order", "text_key")
        .agg(F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("positions")).alias("positions"))
        .mapInArrow(_pack_bitmaps, "doc_order long, text_key long, n_dropped long, keep_bitmap binary")
    )


def kept_lines(text: bytes, keep_bitmap: bytes | None) -> tuple[int, bytes]:
    """The number of lines of a text, and the lines its bitmap keeps."""
    if keep_bitmap is None:
        return text.count(b"\n") + 1, text
    lines = text.split(b"\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(keep_bitmap), np.uint8), count=len(lines))
    return len(lines), b"\n".join(line for line, kept in zip(lines, keep) if kept)


def _line_summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("doc_order", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept_sha256", pa.string())]
    )

    def rows() -> Iterator[tuple]:
        for doc_order, text, n_dropped, bitmap in rows_of(batches, "doc_order", "text", "n_dropped", "keep_bitmap"):
            n_lines, kept = kept_lines(text, bitmap)
            yield doc_order, n_lines, n_dropped or 0, hashlib.sha256(kept).hexdigest()

    return batches_of(rows(), schema)


def line_dedup_summary(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and kept_sha256, the digest of
    the lines that stay, joined by line feeds.  A null or empty text is one
    empty line."""
    return (
        identified_texts(docs)
        .join(repeated_line_bitmaps(docs, min_chars), ["doc_order", "text_key"], "left")
        .select("doc_order", "text", "n_dropped", "keep_bitmap")
        .mapInArrow(_line_summary, "doc_order long, n_lines long, n_dropped long, kept_sha256 string")
        .select(doc_id_of_order(), "n_lines", "n_dropped", "kept_sha256")
    )
