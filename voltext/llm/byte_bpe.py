"""Byte-level BPE encoding and decoding with the ranks of a vocabulary file.

A split pattern cuts a text into words, and each word is encoded by itself:
starting from its single bytes, the neighbouring tokens whose union has the
lowest rank are merged until no union has a rank.  Spark higher-order
functions do this fold over the distinct words of a batch of documents, with
the ranks as a literal map.  A word is written with one character per token,
so that one merge is one text replacement, however long the word is.

Documents never leave their task, and the texts are read once.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import batches_of, rows_of, text_or_empty

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Token 0 is written as this character, token 1 as the next one, and so on.
FIRST_TOKEN = 0x10000
BUCKETS = 1 << 16
#: Characters of text whose distinct words are encoded together.
BATCH_CHARS = 16_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _token(rank: int) -> str:
    return chr(FIRST_TOKEN + rank)


def rank_map(ranks: dict[bytes, int]) -> Column:
    """A literal that leads from two neighbouring tokens to their union.  Spark
    searches a map from its first key on, so the pairs are spread over many
    small maps by their checksum."""
    buckets: list[dict[str, str]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pair = _token(left) + _token(right)
                buckets[zlib.crc32(pair.encode()) % BUCKETS][pair] = _token(rank)
    return F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"), ensure_ascii=False)), "array<map<string,string>>")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def merge_tokens(word: Column, unions: Column) -> Column:
    """Fold the ranked merges over a word of one character per token."""

    def union(pair: Column) -> Column:
        bucket = F.crc32(pair.cast("binary")).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
        return F.get(unions, bucket)[pair]

    def merged(tokens: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(tokens) - 1)
        found = F.transform(places, lambda place: _bound(F.substring(tokens, place, F.lit(2)), union))
        return _bound(found, lambda found: _bound(F.array_min(found), lambda best: replaced(tokens, found, best)))

    def replaced(tokens: Column, found: Column, best: Column) -> Column:
        pair = F.substring(tokens, F.array_position(found, best).cast("int"), F.lit(2))
        return F.struct(F.coalesce(F.replace(tokens, pair, best), tokens).alias("tokens"), best.isNull().alias("done"))

    start = F.struct(word.alias("tokens"), F.lit(False).alias("done"))
    step = lambda state, _: F.when(state.done | (F.length(state.tokens) < 2), state).otherwise(merged(state.tokens))
    return F.aggregate(F.sequence(F.lit(1), F.length(word)), start, step, lambda state: state.tokens)


class Words(dict):
    """The words of a batch of documents, numbered as they come.

    Maps a stretch of text, from a space before a visible character to the
    next such space, to the numbers of its words.  The split pattern always
    cuts there.
    """

    _cut = re.compile(f" (?=[^{WHITE_SPACE}])")
    _words = regex.compile(
        SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]").replace(r"\S", f"[^{WHITE_SPACE}]")
    )

    def __init__(self):
        self.number: dict[str, int] = {}

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        return self.setdefault(stretch, self._numbers(" " + stretch))

    def _numbers(self, text: str) -> tuple[int, ...]:
        if text.isascii() and text[1:].isalpha() and text[0] == " ":  # one word, as most are
            return (self.number.setdefault(text, len(self.number)),)
        return tuple([self.number.setdefault(word, len(self.number)) for word in self._words.findall(text)])

    def of(self, text: str) -> Iterator[int]:
        first, *others = self._cut.split(text)
        return chain(self._numbers(first), chain.from_iterable(map(self.__getitem__, others)))


def _batches_of_words(rows: Iterator[tuple]) -> Iterator[tuple[list[int], array, array, list[str]]]:
    """The doc_ids of a batch of documents, where each document ends, all their
    word numbers, and the words.  Nothing of a batch is kept once it is handed over."""
    rows = iter(rows)
    more = True
    while more:
        doc_ids, ends, numbers, words, chars = [], array("i", [0]), array("i"), Words(), 0
        more = False
        for doc_id, text in rows:
            doc_ids.append(doc_id)
            numbers.extend(words.of(text))
            ends.append(len(numbers))
            chars += len(text)
            if chars >= BATCH_CHARS:
                more = True
                break
        if doc_ids:
            batch = [doc_ids, ends, numbers, list(words.number)]
            del doc_ids, ends, numbers, words
            yield tuple(batch.pop(0) for _ in range(4))


def _speller(ranks: dict[bytes, int]) -> Callable[[str], str]:
    """Writes a word as one token where it has a rank, as its bytes elsewhere."""
    single = {byte: _token(ranks[bytes([byte])]) for byte in range(256)}

    def spelled(word: str) -> str:
        encoded = word.encode("utf-8")
        if encoded in ranks:
            return _token(ranks[encoded])
        return encoded.decode("latin-1").translate(single)

    return spelled


DOCUMENTS = "documents array<struct<doc_id:long,words:array<int>>>"
WORD_BATCH = pa.schema(
    [
        ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("words", pa.list_(pa.int32()))]))),
        ("words", pa.list_(pa.string())),
        ("unmerged", pa.list_(pa.string())),
    ]
)


def _numbered_words(ranks: dict[bytes, int]):
    """Documents as numbers of words, and the words.  Those that still need
    merging are null in ``words`` and stand in ``unmerged``, in the same order."""
    spelled = _speller(ranks)

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ends, numbers, words in _batches_of_words(rows_of(incoming, "doc_id", "text")):
            whole = pa.array([0, len(doc_ids)], pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(memoryview(ends), pa.int32()), pa.array(memoryview(numbers), pa.int32()))
            rows = pa.StructArray.from_arrays([pa.array(doc_ids, pa.int64()), lists], ["doc_id", "words"])
            tokens = list(map(spelled, words))
            del doc_ids, ends, numbers, words
            merged = pa.array([[word if len(word) == 1 else None for word in tokens]], pa.list_(pa.string()))
            unmerged = pa.array([[word for word in tokens if len(word) > 1]], pa.list_(pa.string()))
            del tokens
            batch = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(whole, rows), merged, unmerged], schema=WORD_BATCH)
            del lists, rows, merged, unmerged
            yield batch
            del batch

    return batches


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])


def _joined_documents(ranks: dict[bytes, int]):
    """Each document's ids from the tokens of its words, and the bytes that
    these ids stand for."""
    pieces = {rank: token for token, rank in ranks.items()}

    def encoded(documents: pa.Array, words: pa.Array, unmerged: pa.Array) -> Iterator[tuple]:
        rest = iter(unmerged.to_pylist())
        words = [next(rest) if tokens is None else tokens for tokens in words.to_pylist()]
        for document in documents:
            tokens = "".join(map(words.__getitem__, document["words"].values.to_numpy().tolist()))
            ids = np.frombuffer(tokens.encode("utf-32-le"), "<u4") - np.uint32(FIRST_TOKEN)
            yield document["doc_id"].as_py(), ids.astype("<u4").tobytes(), b"".join(map(pieces.__getitem__, ids.tolist()))

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for row in range(batch.num_rows):
                yield from batches_of(encoded(*(batch.column(name)[row].values for name in WORD_BATCH.names)), ENCODED, 1_000)
            del batch  # before the next one arrives

    return batches


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per row of ``docs``: doc_id, ``ids`` (binary, each id as
    four little-endian bytes) and ``decoded`` (binary, the bytes the ids stand
    for).  A null or empty text has no ids.  Special tokens are ordinary text.
    All other columns are left behind.  A text may be a few hundred megabytes
    long: its ids take four bytes each, and Spark holds 2 GB in one value.

    ``ranks_path`` defaults to byte_bpe_multi_50k.tiktoken in the folder named
    by TOKENIZER_DIR.  Ranks must follow the order in which the vocabulary
    learned its tokens, as is usual; at most 65,536 tokens are expected.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    numbered = texts.mapInArrow(_numbered_words(ranks), f"{DOCUMENTS}, words array<string>, unmerged array<string>")
    merged = _bound(rank_map(ranks), lambda unions: F.transform("unmerged", lambda word: merge_tokens(word, unions)))
    return numbered.withColumn("unmerged", merged).mapInArrow(_joined_documents(ranks), "doc_id long, ids binary, decoded binary")
