"""SimHash near-duplicate groups with bit-sliced distance computation.

Equal fingerprints are collapsed first.  Two fingerprints within the radius
agree in all but ``radius`` of ``radius + 2`` bit blocks, so each is filed
under every pair of its blocks, and only fingerprints that share a file are
compared.  A file is compared vertically: one bit plane per fingerprint bit,
64 candidates to a machine word, with carry-save counters that add up all
distances at once; a query is abandoned as soon as every candidate exceeds
the radius.  Large files are split into cells that together hold every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import NO_DOC_ID, batches_of, doc_id_of_order, identified_texts, rows_of, unused_name
from voltext.operators.graph import connected_components
from voltext.session import stored

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
CELL = 1024


def text_fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A bit is set if it is set in more than half of the shingles' XXH64
    hashes.  A text with fewer words is one shingle, one without words has
    the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), np.uint8).reshape(n, 8)
    for start in range(0, n, 8192):
        ones += np.unpackbits(hashes[start : start + 8192], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def _fingerprints(shingle_words: int):
    schema = pa.schema([("doc_order", pa.int64()), ("text_key", pa.int64()), ("fingerprint", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_order, text_key, text in rows_of(batches, "doc_order", "text_key", "text"):
            yield doc_order, text_key, text_fingerprint(text, shingle_words)

    return lambda batches: batches_of(rows(batches), schema)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """64 rows of machine words; bit i of row b is bit b of fingerprint i."""
    bits = np.unpackbits(fingerprints.astype(">u8").view(np.uint8)).reshape(-1, 64).T
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view("<u8")


def near_pairs(fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All i < j whose fingerprints differ in at most ``radius`` bits."""
    n = len(fingerprints)
    planes = bit_planes(fingerprints)
    queries = np.arange(n)
    later = np.arange(64 * planes.shape[1])[None, :] > queries[:, None]
    later[:, n:] = False
    exceeded = ~np.ascontiguousarray(np.packbits(later, axis=1, bitorder="little")).view("<u8")
    width = max(1, radius.bit_length())
    # Counters start so high that one difference too many carries out of them.
    start = 2**width - 1 - radius
    counters = [np.full_like(exceeded, FULL if start >> c & 1 else 0) for c in range(width)]
    for plane in range(64):
        if plane % 8 == 0:
            open_ = (exceeded != FULL).any(axis=1)
            if not open_.all():
                queries, exceeded = queries[open_], exceeded[open_]
                counters = [counter[open_] for counter in counters]
        if not len(queries):
            break
        own = fingerprints[queries] >> np.uint64(63 - plane) & np.uint64(1)
        carry = planes[plane][None, :] ^ (np.uint64(0) - own)[:, None]
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        exceeded |= carry
    near = np.unpackbits((~exceeded).view(np.uint8), axis=1, bitorder="little")
    rows, candidates = np.nonzero(near)
    return queries[rows], candidates


def _star_links(fingerprints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links of each fingerprint to the first one of its group in this block:
    as many as fingerprints, however many pairs are near."""
    root = np.arange(len(fingerprints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in zip(*(side.tolist() for side in near_pairs(fingerprints, radius))):
        i, j = find(i), find(j)
        root[max(i, j)] = min(i, j)
    signed = fingerprints.view(np.int64).tolist()
    for i in range(len(fingerprints)):
        if (first := find(i)) != i:
            yield signed[first], signed[i]


def _compare_files(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        block: list[int] = []
        current, begun = None, 0
        for file, fingerprint in rows_of(batches, "file", "fingerprint", step=5000):
            if file != current:
                # Small files share a block; any pair found in it is a true one.
                if len(block) >= CELL // 4:
                    yield from _star_links(np.unique(np.array(block, np.int64)).view(np.uint64), radius)
                    block = []
                current = file
            block.append(fingerprint)
        if block:
            yield from _star_links(np.unique(np.array(block, np.int64)).view(np.uint64), radius)

    return lambda batches: batches_of(rows(batches), schema)


def _filed(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once per pair of its bit blocks: file, fingerprint.
    Files with one fingerprint are left out, large ones dealt over cells."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [
        F.struct(F.lit(number).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for number, (a, b) in enumerate(combinations(masks, 2))
    ]
    filed = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    sizes = filed.groupBy("pair", "bits").agg(F.ceil(F.count("*") / CELL).alias("parts"), F.count("*").alias("n"))
    filed = filed.join(sizes.where("n > 1"), ["pair", "bits"])
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = filed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return cells.select(
        F.xxhash64("pair", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("file"), "fingerprint"
    )


def fingerprint_groups(documents: DataFrame, radius: int) -> DataFrame:
    """The group of each distinct fingerprint: fingerprint, component (one of
    the group's fingerprints) and first_doc (the smallest doc_order reachable
    over links of at most ``radius`` bits)."""
    distinct = documents.groupBy("fingerprint").agg(F.min("doc_order").alias("doc_order"))
    links = (
        _filed(distinct.select("fingerprint"), radius)
        .repartition("file")
        .sortWithinPartitions("file")
        .mapInArrow(_compare_files(radius), "a long, b long")
    )
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    component = F.coalesce("component", "fingerprint").alias("component")
    member = distinct.join(components, "fingerprint", "left").select("fingerprint", component, "doc_order")
    first = member.groupBy("component").agg(F.min("doc_order").alias("first_doc"))
    return member.join(first, "component").select("fingerprint", "component", "first_doc")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group.

    Null and empty texts have the fingerprint zero and are linked like any
    other.  A group whose documents all lack a doc_id has a null component_id.
    """
    documents = stored(fingerprints_of(docs, shingle_words), "fingerprints")
    return documents.join(fingerprint_groups(documents, radius), "fingerprint").select(
        doc_id_of_order(),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("first_doc"), F.lit(NO_DOC_ID)).alias("component_id"),
    )


def fingerprints_of(docs: DataFrame, shingle_words: int) -> DataFrame:
    return identified_texts(docs).mapInArrow(
        _fingerprints(shingle_words), "doc_order long, text_key long, fingerprint long"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The documents with one of each near-duplicate group: the row with the
    smallest doc_id stays, unchanged, with all its columns."""
    documents = stored(fingerprints_of(docs, shingle_words), "fingerprints")
    firsts = (
        documents.join(fingerprint_groups(documents, radius), "fingerprint")
        .groupBy("component")
        .agg(F.min(F.struct("doc_order", "text_key")).alias("first"))
        .select("first.*")
    )
    order, key = unused_name(docs, "doc_order"), unused_name(docs, "text_key")
    kept = firsts.select(F.col("doc_order").alias(order), F.col("text_key").alias(key))
    marked = docs.withColumns(
        {
            order: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)),
            key: F.xxhash64(F.coalesce(F.col("text"), F.lit(""))),
        }
    )
    return marked.join(kept, [order, key], "left_semi").dropDuplicates([order, key]).select(*docs.columns)
