"""Phrases whose words stand together more often than their parts suggest.

Every word of a text starts a suffix of at most four words, up to the next
punctuation mark.  Equal suffixes are counted once per batch of texts, and all
suffixes are routed by their leading words, so that every phrase is counted in
one task.  A word too frequent for one task is routed together with the word
after it, and so on: a route ends with the first word that is not frequent, and
so never holds more suffixes than that word has occurrences.

Words that are too rare for any phrase end a suffix too.

Each task sorts pointers to its suffixes by multikey quicksort: a pivot word
splits them into smaller, equal and larger, and the equal ones go on with their
next word.  The weight of an equal part is the count of its phrase.  Parts that
are too light for any phrase are abandoned unsorted.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltext.llm.tables import rows_of, text_or_empty
from voltext.session import stored

MOST_WORDS = 4
#: Suffixes that one task can hold and sort.
TASK_SUFFIXES = 2_000_000
#: Characters of text whose equal suffixes are counted before they are sent.
BATCH_CHARS = 8_000_000
TOP_SALTS = 64
#: Words are marked in a table of 2 ** MARK_BITS bits, which is 8 MB for texts of any size.
MARK_BITS = 26
BITMAP_BITS = 1 << 15
#: Ends a piece: . , ; : ! ? and line feed, vertical tab, form feed, carriage return.
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: Stands between the pieces of a batch; no word holds a line feed.
GAP = b"\n"


def pieces(text: str) -> list[list[bytes]]:
    """The words of a text, piece by piece, with A to Z in lower case."""
    split = (piece.split() for piece in text.encode("utf-8").lower().translate(_ENDS).split(GAP))
    return [words for words in split if words]


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict[bytes, int], array]]:
    """A batch of texts as word numbers, one language at a time: the number of
    each word, and the texts with a zero after each piece.  A language is let go
    before the next one is handed over."""
    held: dict[str, tuple[dict[bytes, int], array]] = {}
    chars = 0
    for lang, text in rows_of(batches, "lang", "text"):
        if lang not in held:
            held[lang] = {GAP: 0}, array("i")
        number, stream = held[lang]
        for words in pieces(text):
            stream.extend([number.setdefault(word, len(number)) for word in words])
            stream.append(0)
        chars += len(text)
        if chars >= BATCH_CHARS:
            del number, stream
            while held:
                lang = next(iter(held))
                yield lang, *held.pop(lang)
            chars = 0
    number = stream = None
    while held:
        lang = next(iter(held))
        yield lang, *held.pop(lang)


WORD_COUNTS = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, number, stream in _words_by_language(batches):
        counts = np.bincount(np.array(stream, np.int32), minlength=len(number))[1:]
        words = pa.array(number, pa.binary()).cast(pa.string())[1:]
        del number, stream
        for start in range(0, len(words), 50_000):
            part = slice(start, start + 50_000)
            columns = [pa.array([lang] * len(words[part])), words[part], pa.array(counts[part])]
            yield pa.RecordBatch.from_arrays(columns, schema=WORD_COUNTS)


SUFFIXES = pa.schema(
    [
        ("lang", pa.string()),
        ("suffix", pa.string()),
        # The suffix counts for its phrases of these lengths.
        ("shortest", pa.int32()),
        ("longest", pa.int32()),
        ("weight", pa.int64()),
        ("route", pa.int64()),
    ]
)


def _summed(windows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of word numbers with the sums of their weights."""
    bits = used = int(windows.max(initial=1)).bit_length()
    keys = windows[:, 0].astype(np.int64)
    for column in windows.T[1:]:
        if used + bits > 63:
            _, keys = np.unique(keys, return_inverse=True)
            used = len(keys).bit_length()
        keys = keys << bits | column
        used += bits
    _, places, groups = np.unique(keys, return_index=True, return_inverse=True)
    return windows[places], np.bincount(groups, weights).astype(np.int64)


def marked_words(words: DataFrame) -> np.ndarray:
    """A bit for the checksum of each language and word.  Other words can share
    a set bit; that only lets a few suffixes pass in vain."""
    place = F.crc32(F.concat_ws("\n", "lang", "word").cast("binary")).bitwiseAND(F.lit((1 << MARK_BITS) - 1)) + 1
    bitmaps = words.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in bitmaps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        start = (row.bucket - 1) * BITMAP_BITS // 8
        marks[start : start + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return marks


def _suffixes(frequent: frozenset[bytes], marks: np.ndarray):
    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, number, stream in _words_by_language(incoming):
            # A word too rare for any phrase ends a suffix like punctuation.
            start = crc32(lang.encode() + GAP)
            places = np.array([crc32(word, start) for word in number], np.int64) & (1 << MARK_BITS) - 1
            marked = marks[places >> 3] >> (places & 7).astype(np.uint8) & 1
            padded = np.concatenate([np.array(stream, np.int32), np.zeros(MOST_WORDS, np.int32)])
            padded *= marked[padded]
            windows = np.lib.stride_tricks.sliding_window_view(padded, MOST_WORDS)
            windows = windows * np.minimum.accumulate(windows > 0, axis=1)
            windows = windows[windows[:, 1] > 0]  # single words are counted elsewhere
            if not len(windows):
                continue
            windows, weights = _summed(windows, np.ones(len(windows)))
            spellings = pa.array(number, pa.binary()).cast(pa.string())
            hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in number], np.uint64)
            is_frequent = np.array([word in frequent for word in number])
            del number, stream, padded
            leading = np.cumprod(is_frequent[windows], axis=1).sum(axis=1)

            def routed(windows, weights, route_words, shortest, longest):
                route = np.full(len(windows), xxhash.xxh3_64_intdigest(lang), np.uint64)
                for place, column in enumerate(windows.T):
                    mixed = (route ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
                    route = np.where(place < route_words, mixed ^ mixed >> np.uint64(29), route)
                for start in range(0, len(windows), 50_000):
                    part = slice(start, start + 50_000)
                    words = [spellings.take(pa.array(c, mask=c == 0)) for c in windows[part].T]
                    columns = [
                        pa.array(np.full(len(words[0]), lang, object), pa.string()),
                        pc.binary_join_element_wise(*words, " ", null_handling="skip"),
                        pa.array(shortest[part], pa.int32()),
                        pa.array(longest[part], pa.int32()),
                        pa.array(weights[part]),
                        pa.array(route[part].view(np.int64)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=SUFFIXES)

            lengths = (windows > 0).sum(axis=1)
            route_words = np.minimum(leading + 1, MOST_WORDS)
            shortest = np.maximum(route_words, 2)
            whole = lengths >= shortest
            yield from routed(*(a[whole] for a in (windows, weights, route_words, shortest, lengths)))
            # Suffixes that begin with a phrase of frequent words only take many routes.  Such phrases travel by themselves.
            for length in range(2, MOST_WORDS):
                spread = leading >= length
                if spread.any():
                    phrases, sums = _summed(windows[spread] * (np.arange(MOST_WORDS) < length), weights[spread])
                    yield from routed(phrases, sums, *[np.full(len(phrases), length)] * 3)

    return batches


def heavy_phrases(
    keys: np.ndarray, weights: np.ndarray, shortest: np.ndarray, longest: np.ndarray, least: int
) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers to the rows of ``keys`` (language, then
    words; -1 after the last), as far as parts weigh ``least`` or more.

    Yields a pointer to each phrase of two words or more that occurs so often,
    its length and its count.
    """
    parts = [(np.arange(len(keys)), keys[:, 0], weights, 0)]
    while parts:
        pointers, column, weight, depth = parts.pop()
        if not len(pointers):
            continue
        pivot = sorted((column[0], column[len(column) // 2], column[-1]))[1]
        for side in (column < pivot, column > pivot):
            lighter = weight[side]
            if lighter.sum() >= least:
                parts.append((pointers[side], column[side], lighter, depth))
        same = column == pivot
        equal, weight = pointers[same], weight[same]
        if pivot < 0 or weight.sum() < least:
            continue
        if depth >= 2:
            count = int(weight[(shortest[equal] <= depth) & (depth <= longest[equal])].sum())
            if count >= least:
                yield int(equal[0]), depth, count
        if depth < keys.shape[1] - 1:
            parts.append((equal, keys[equal, depth + 1], weight, depth + 1))


PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


def _numbered(values: pa.Array, number: dict[str, int]) -> np.ndarray:
    """The values as numbers that stay the same from batch to batch."""
    encoded = values.dictionary_encode()
    known = [number.setdefault(value, len(number)) for value in encoded.dictionary.to_pylist()]
    return np.array(known, np.int32)[encoded.indices]


def _count_phrases(least: int):
    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Suffixes are kept as numbers only, a fraction of their text.
        langs: dict[str, int] = {}
        number: dict[str, int] = {}
        held = []
        for batch in incoming:
            if not batch.num_rows:
                continue
            words = pc.split_pattern(batch["suffix"], " ")
            offsets = words.offsets.to_numpy()
            keys = np.full((batch.num_rows, MOST_WORDS + 1), -1, np.int32)
            keys[:, 0] = _numbered(batch["lang"], langs)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            keys[rows, np.arange(len(rows)) - offsets[rows] + 1] = _numbered(words.flatten(), number)
            lengths = (batch[name].to_numpy().astype(np.int8) for name in ("shortest", "longest"))
            held.append((keys, batch["weight"].to_numpy().copy(), *lengths))
        if not held:
            return
        columns = [list(column) for column in zip(*held)]
        held.clear()
        keys, *numbers = (np.concatenate(columns.pop(0)) for _ in range(4))
        lang_of, word_of = list(langs), list(number)
        found = [
            (lang_of[keys[place, 0]], " ".join([word_of[word] for word in keys[place, 1 : length + 1]]), length, count)
            for place, length, count in heavy_phrases(keys, *numbers, least)
        ]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), PHRASES)], schema=PHRASES)

    return batches


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``least`` times or more in
    the texts of a language (lang, phrase, words, n), and the number of word
    occurrences of each language (lang, n)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, n long")
    words = stored(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    # One in so many words at most, so this list stays short beside the texts.
    frequent = words.where(F.col("n") > TASK_SUFFIXES // 16).select("word").distinct().toArrow()["word"].to_pylist()
    suffixes = texts.mapInArrow(
        _suffixes(frozenset(word.encode() for word in frequent), marked_words(words.where(F.col("n") >= least))),
        "lang string, suffix string, shortest int, longest int, weight long, route long",
    )
    phrases = (
        suffixes.repartition(n_words // TASK_SUFFIXES + 1, "route")
        .drop("route")
        .mapInArrow(_count_phrases(least), "lang string, phrase string, words int, n long")
    )
    single = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n")
    return stored(phrases.unionByName(single), "frequent-phrases"), totals


def _parts_of(phrases: DataFrame) -> DataFrame:
    """Every shorter phrase of two words or more inside a phrase, with the
    count of the most frequent phrase around it."""
    inside = F.expr(
        """flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
           first -> array_join(slice(split(phrase, ' '), first, size), ' '))))"""
    )
    longer = phrases.where("words > 2").select("lang", "n", F.explode(inside).alias("phrase"))
    return longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    A phrase is cut where its parts r and l bind least; its score is two
    million times its count a over l + r, rounded down.  Phrases that mostly
    stand inside a longer one (in 80 of 100 places or more) are left out.
    Returns the first ``most`` of each language by score, count and phrase:
    lang, rank, phrase, a, l, r, n (words of the language) and score.

    Phrases do not cross punctuation or line ends.  A null text has no words; a
    null language counts as ``und``.  Repeated rows count each time.  Texts
    may be as long as a task can hold several times over.  All columns but
    lang and text are left behind; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least)
    candidates = phrases.where("words > 1").withColumnRenamed("n", "a")
    cuts = candidates.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"),
    )
    part = lambda text, count: phrases.select("lang", F.col("phrase").alias(text), F.col("n").alias(count))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (l + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    free = weakest.join(_parts_of(phrases), ["lang", "phrase"], "left").where("around is null or 100 * around < 80 * a")
    kept = free.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    def first_rows(rows: DataFrame, *keys: str | Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)

    # A first choice in many tasks leaves few rows for the final one.
    best = first_rows(first_rows(kept, "lang", F.crc32(F.col("phrase").cast("binary")) % TOP_SALTS), "lang")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
