"""Packing token sequences into training windows by multiway differencing.

Documents are cut into full windows first.  What remains is cut into pieces
of at most a quarter window and packed a block at a time: the Karmarkar-Karp
method starts with every piece in a partition of its own and keeps merging
the two partial partitions with the largest imbalance, fullest window against
emptiest, until one partition with nearly equal windows is left.  When its
fullest window exceeds the capacity, the block gets one more window and is
partitioned anew.  A block lives in one task, so packing needs no shuffle.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltext.llm.tables import batches_of, rows_of, text_or_empty

BLOCK_WINDOWS = 128
#: Filling a block to this share leaves room for the imbalance that remains.
TARGET_FILL = 0.985
#: Longer chunks, as in texts without spaces, are encoded anew each time.  With
#: four bytes an id, the cache stays below about 250 MB.
MAX_CACHED_WORDS, MAX_CACHED_BYTES = 500_000, 64


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of white-space separated
    chunks, encoded on first use.

    The tokenizer lower-cases, drops white space and never joins across it or
    from a letter to punctuation, so the ids of a text are those of its words
    and end marks in order.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)

    def __missing__(self, chunk: bytes) -> bytes:
        if chunk[-1:] in (b".", b",") and chunk[-2:-1].isalpha():
            encoded = self[chunk[:-1]] + self[chunk[-1:]]
        else:
            ids = self._tokenizer.encode(chunk.decode("utf-8", "replace"), add_special_tokens=False).ids
            encoded = array("I", ids).tobytes()
        if len(chunk) <= MAX_CACHED_BYTES:
            self[chunk] = encoded
        return encoded

    def encode(self, text: bytes) -> bytes:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        # Special tokens are spelled "<|...|>" and are the one thing whose case counts.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The words a worker process has encoded, kept from task to task."""
    return WordIds(tokenizer_path)


def difference_partition(sizes: Sequence[int], windows: int) -> np.ndarray:
    """The window of each piece, by Karmarkar-Karp multiway differencing."""
    following = np.arange(len(sizes))  # pieces of one window form a ring
    heap = []
    for piece, size in enumerate(sizes):
        sums, ring = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], ring[0] = size, piece
        heap.append((-int(size), piece, sums, ring))
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, sums, ring = heapq.heappop(heap)
        _, _, other_sums, other_ring = heapq.heappop(heap)
        sums, other_ring = sums + other_sums[::-1], other_ring[::-1]
        both = (ring >= 0) & (other_ring >= 0)
        mine, other = ring[both], other_ring[both]
        following[mine], following[other] = following[other], following[mine]
        ring = np.where(ring >= 0, ring, other_ring)
        order = np.argsort(-sums, kind="stable")
        sums, ring = sums[order] - sums[order[-1]], ring[order]
        heapq.heappush(heap, (-int(sums[0]), serial, sums, ring))
        serial += 1
    window_of = np.zeros(len(sizes), np.int64)
    for window, first in enumerate(heap[0][3]):
        piece = first
        while piece >= 0:
            window_of[piece] = window
            piece = following[piece]
            if piece == first:
                break
    return window_of


def balanced_windows(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """The window of each piece; the number of windows rises until none
    exceeds the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        window_of = difference_partition(sizes, windows)
        if np.bincount(window_of, sizes).max() <= capacity:
            return window_of
        windows += 1


def _pack(tokenizer_path: str, capacity: int, end_id: int, with_ids: bool):
    fields = [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
    schema = pa.schema(fields + [("token_ids", pa.list_(pa.int32()))] * with_ids)
    end, most, block_tokens = np.array([end_id], "<u4").tobytes(), max(1, capacity // 4), BLOCK_WINDOWS * capacity

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words = word_ids(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        block, room = [], int(block_tokens * TARGET_FILL)

        def piece(doc_id, ids, start, length):
            own = ids[4 * start : 4 * (start + length)]
            extra = (np.frombuffer(own, "<i4"),) if with_ids else ()
            return (doc_id, start, length, zlib.crc32(own), len(ids) // 4), extra

        def packed():
            nonlocal sequence
            window_of = balanced_windows([known[2] for known, _ in block], capacity)
            used = np.zeros(window_of.max() + 1, np.int64)
            for (known, extra), window in zip(block, window_of):
                yield *known, sequence + int(window), int(used[window]), *extra
                used[window] += known[2]
            sequence += len(used)

        for doc_id, text in rows_of(batches, "doc_id", "text"):
            ids = words.encode(text) + end
            start, n_ids = 0, len(ids) // 4
            while n_ids - start >= capacity:
                known, extra = piece(doc_id, ids, start, capacity)
                yield *known, sequence, 0, *extra
                start, sequence = start + capacity, sequence + 1
            while start < n_ids:
                length = min(most, n_ids - start, room)
                block.append(piece(doc_id, ids, start, length))
                start, room = start + length, room - length
                if not room:
                    yield from packed()
                    block, room = [], int(block_tokens * TARGET_FILL)
        if block:
            yield from packed()

    return lambda batches: batches_of(rows(batches), schema, 2000 if with_ids else 10_000)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    with_ids: bool = False,
) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into
    sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: doc_id, start (ids of the
    document before the piece), length, ids_crc32 (of the little-endian
    unsigned 32-bit ids), doc_tokens, sequence_id and offset in the sequence;
    ``with_ids`` adds the ids.  A null or empty text is its end id alone.
    Repeated rows are packed once each.  ``tokenizer_path`` defaults to
    word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        + ", token_ids array<int>" * with_ids
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(_pack(path, capacity, end_id, with_ids), schema)
