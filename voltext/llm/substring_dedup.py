"""Removal of long passages that an earlier document already has.

Seed: in every window of words, the neighbouring words with the smallest hash
are the window's anchor.  Equal windows have equal anchors, so only documents
that share an anchor are joined.  Windows in a row mostly share one anchor and
form a segment.

Extend: segments that are equal as a whole repeat in every window, which
settles all copies of a passage at once, however many there are.  Where an
anchor stands in different surroundings, the match is followed to both sides
window by window.  Only the first document of each different segment takes
part in that, and windows meet through their keys, never as pairs of
documents.  Runs of repeated windows join into maximal repeats.

A key is 128 bits of polynomial hash over the words' own 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import batches_of, doc_id_of_order, identified_texts, rows_of
from voltext.session import stored

ANCHOR_WORDS = 6
#: A long text is hashed this many windows at a time.
CHUNK = 1 << 18
PLACE_BITS = 30
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WordHashes:
    """Hashes of any run of words of one text, by differences of prefix sums."""

    _powers = _inverses = np.ones((2, 1), np.uint64)

    def __init__(self, words: list[bytes]):
        n = len(words)
        if WordHashes._powers.shape[1] < n:
            grow = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])
            WordHashes._powers = np.stack([grow(base) for base in BASES])
            WordHashes._inverses = np.stack([grow(pow(base, -1, 2**64)) for base in BASES])
        own = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(n, 2).T
        self._sums = np.zeros((2, n + 1), np.uint64)
        np.cumsum(own * self._powers[:, :n], axis=1, out=self._sums[:, 1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Two signed 64-bit halves for each run."""
        return ((self._sums[:, starts + lengths] - self._sums[:, starts]) * self._inverses[:, starts]).view(np.int64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by repeated doubling."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = np.minimum(values[:-step], values[step:])
        reached += step
    return values


def anchored_segments(hashes: WordHashes, n_words: int, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: first window, number of windows
    and the anchor's place."""
    grams = hashes.of(np.arange(n_words - ANCHOR_WORDS + 1), ANCHOR_WORDS)[0].view(np.uint64)
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    places = np.arange(len(grams), dtype=np.uint64)
    packed = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places
    anchor = sliding_minimum(packed, window - ANCHOR_WORDS + 1) & np.uint64((1 << PLACE_BITS) - 1)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return first, np.diff(np.r_[first, len(anchor)]), anchor[first].astype(np.int64)


def _segments(window: int):
    names = ["doc_order", "text_key", "anchor", "key_a", "key_b", "first", "windows"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_order, text_key, text in rows_of(incoming, "doc_order", "text_key", "text"):
            words = text.split()
            for begin in range(0, len(words) - window + 1, CHUNK):
                part = words[begin : begin + CHUNK + window - 1]
                hashes = WordHashes(part)
                first, windows, place = anchored_segments(hashes, len(part), window)
                keys = hashes.of(first, windows + window - 1)
                anchor = hashes.of(place, ANCHOR_WORDS)[0]
                columns = [np.full(len(first), doc_order), np.full(len(first), text_key), anchor, *keys, first + begin, windows]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return batches


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Fewer and larger batches."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, count = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _segment_windows(window: int):
    names = ["doc_order", "text_key", "key_a", "key_b", "first"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_order, text_key, text, segments in rows_of(incoming, "doc_order", "text_key", "text", "segments", step=64):
            words = text.split()
            for segment in segments:
                first, windows = segment["first"], segment["windows"]
                starts = np.arange(windows)
                keys = WordHashes(words[first : first + windows + window - 1]).of(starts, window)
                columns = [np.full(windows, doc_order), np.full(windows, text_key), *keys, starts + first]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return batches


def _first_holders(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that stand in several documents, with the first of them.
    Stored, so that a join with it can split a frequent key."""
    holders = rows.groupBy(*keys).agg(F.min("doc_order").alias("first_doc"), F.max("doc_order").alias("last_doc"))
    return stored(holders.where("first_doc < last_doc").drop("last_doc"), "first-holders")


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """The words that lie in a passage of ``window`` words or more which also
    starts in a document with a smaller doc_id.

    Returns doc_order and text_key (see ``identified_texts``) and spans, an
    array of (first, last) places of such windows, for the documents that
    have any.
    """
    texts = identified_texts(docs)
    find = _segments(window)
    segments = stored(
        texts.mapInArrow(
            lambda batches: _gathered(find(batches)),
            "doc_order long, text_key long, anchor long, key_a long, key_b long, first long, windows long",
        ),
        "segments",
    )
    shared = stored(segments.join(_first_holders(segments, "anchor").drop("first_doc"), "anchor"), "shared-segments")

    alike = ["anchor", "key_a", "key_b", "windows"]
    copies = shared.join(_first_holders(shared, *alike), alike).where("first_doc < doc_order")
    settled = copies.select("doc_order", "text_key", "first", (F.col("first") + F.col("windows") - 1).alias("last"))

    leaders = stored(shared.groupBy(*alike).agg(F.min("doc_order").alias("doc_order")), "first-segments")
    varied = leaders.groupBy("anchor").agg(F.count("*").alias("surroundings")).where("surroundings > 1").select("anchor")
    varied = stored(varied, "varied-anchors")  # so that the join can split a frequent anchor
    leaders = stored(leaders.join(varied, "anchor"), "segment-leaders")
    wanted = (
        shared.join(leaders, [*alike, "doc_order"])
        .groupBy("doc_order", "text_key")
        .agg(F.collect_list(F.struct("first", "windows")).alias("segments"))
    )
    expand = _segment_windows(window)
    windows = stored(
        texts.join(wanted, ["doc_order", "text_key"]).mapInArrow(
            lambda batches: _gathered(expand(batches)),
            "doc_order long, text_key long, key_a long, key_b long, first long",
        ),
        "windows",
    )
    followed = (
        windows.join(_first_holders(windows, "key_a", "key_b"), ["key_a", "key_b"])
        .where("first_doc < doc_order")
        .select("doc_order", "text_key", "first", F.col("first").alias("last"))
    )
    return (
        settled.unionByName(followed)
        .groupBy("doc_order", "text_key")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )


def kept_words(text: bytes, spans: list[dict] | None, window: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those outside all repeats."""
    words = text.split()
    if not spans:
        return len(words), words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, [span["first"] for span in spans], 1)
    np.add.at(depth, [span["last"] + window for span in spans], -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def _word_summary(window: int):
    schema = pa.schema(
        [("doc_order", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_order, text, spans in rows_of(batches, "doc_order", "text", "spans", step=64):
            n_words, kept = kept_words(text, spans, window)
            yield doc_order, n_words, n_words - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()

    return lambda batches: batches_of(rows(batches), schema)


def substring_dedup_summary(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256, the digest of
    the words that stay, joined by single spaces.

    Words are separated by ASCII white space and compared unchanged.  Null and
    empty texts have none.  Rows that share a doc_id never remove each other's
    words.  Documents without a doc_id come after all others.
    """
    return (
        identified_texts(docs)
        .join(repeated_spans(docs, window), ["doc_order", "text_key"], "left")
        .select("doc_order", "text", "spans")
        .mapInArrow(_word_summary(window), "doc_order long, n_words long, n_removed long, kept_sha256 string")
        .select(doc_id_of_order(), "n_words", "n_removed", "kept_sha256")
    )
