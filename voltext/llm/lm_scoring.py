"""Language-model scores by context-tree weighting (CTW).

A text is modelled as its lower-cased words, each ended by a space, and one
line feed at the end.  Every byte is eight binary decisions, and every
decision has a Krichevsky-Trofimov estimate in each context of zero to
``DEPTH`` preceding bytes.  The weight of each depth comes from how well it
coded the training corpus, by the usual recursion from the leaves to the root.

Counts cover the whole training corpus and are summed in Spark.  Every context
seen at least ``LEAST`` times has a node of its own, however large the corpus;
what the single occurrences have in common is coded by a node for the rest,
which also serves contexts that training never saw.

The tree is never held in one place.  All contexts that end in the same
``TOP + 1`` bytes are weighted together in one task, and only the contexts of up
to ``TOP`` bytes, whose number is bounded, are joined at the driver.  The result
is a stored table with the code length of every byte string of the corpus.
Texts look the most common ones up inside tasks and join the others.

The word frequencies beside it tell tokens apart by 64-bit hashes: among a
hundred million distinct words, the odds that any two share one are below one
in three thousand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import batches_of, doc_id_of_order, identified_texts, rows_of
from voltext.session import stored

DEPTH = 6
LEAST = 2
TOP = 2
#: Words that make up one token in this many are looked up inside tasks.
FREQUENT = 1_000_000
#: Byte strings whose code lengths are looked up inside tasks, and the slots for them.
COMMON = 2_000_000
SLOT_BITS = 22
#: Byte strings weighted at a time.
FAMILIES = 1_000_000
END = b"\n"
#: Distinct byte grams, and distinct words, a task holds before it passes them on.
HELD = 6_000_000
#: Powers of an odd number, for the hashes of tokens.
POWERS = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))
LOG2_10 = math.log2(10)


def modelled(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.frombuffer(END * DEPTH + b" ".join([*words, END]), np.uint8)


def token_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each token of a modelled text, its end last: a polynomial in
    the bytes of the token, modulo 2**64."""
    text = data[DEPTH:]
    starts = np.concatenate([[0], np.flatnonzero(text[:-1] == 32) + 1])
    lengths = np.diff(starts, append=len(text))
    longest = lengths.max()
    powers = POWERS if longest <= len(POWERS) else np.cumprod(np.full(longest, POWERS[0]))
    places = np.arange(len(text))
    places -= np.repeat(starts, lengths)
    terms = powers.take(places)
    terms *= text
    return np.add.reduceat(terms, starts).view(np.int64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series at x + 6."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


#: Most counts are small, and reading is faster than computing.
TABULATED = {more: log_gamma(np.arange(4096) + more) for more in (0.5, 1.0)}


def log_gamma_of_counts(counts: np.ndarray, more: float) -> np.ndarray:
    """ln of the gamma function at whole counts plus 0.5 or 1."""
    table = TABULATED[more]
    values = table.take(counts.astype(np.int64), mode="clip")
    large = counts >= len(table)
    values[large] = log_gamma(counts[large] + more)
    return values


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a whole binary sequence."""
    halves = log_gamma_of_counts(zeros, 0.5) + log_gamma_of_counts(ones, 0.5)
    return halves - log_gamma_of_counts(zeros + ones, 1.0) - math.log(math.pi)


def kt_zero(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (zeros + 0.5) / (zeros + ones + 1)


def _mask(depth: int, level: int = 0) -> int:
    return (1 << 8 * depth + level) - 1 if depth >= 0 else 0


class Layer(NamedTuple):
    """One decision of the next byte in all contexts of one length."""

    parent: np.ndarray  # place of the context one byte shorter in the next layer
    kept: np.ndarray  # whether the context has a node of its own
    weight: np.ndarray
    own_zero: np.ndarray
    rest_zero: np.ndarray


class Nodes(NamedTuple):
    """Decisions by context and the bits of the next byte so far (``code``):
    their zeros and ones, and of the kept contexts one byte longer the ln
    probability, zeros and ones."""

    code: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray
    kept_zeros: np.ndarray
    kept_ones: np.ndarray


def context_totals(context: np.ndarray, n: np.ndarray, depths: range) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length the contexts in order and how often they occur."""
    totals = {}
    for depth in depths:
        context, place = np.unique(context & _mask(depth), return_inverse=True)
        n = np.bincount(place, n, len(context))
        totals[depth] = context, n
    return totals


def climb(level: int, depths: range, nodes: Nodes, totals: dict) -> tuple[list[Layer], Nodes]:
    """Weight one decision from the longest of these contexts to the shortest."""
    layers = []
    for depth in depths:
        contexts, times = totals[depth]
        kept = times[np.searchsorted(contexts, nodes.code >> level)] >= (LEAST if depth else 0)
        rest = nodes.zeros - nodes.kept_zeros, nodes.ones - nodes.kept_ones
        own = weighted = kt_block(nodes.zeros, nodes.ones)
        weight = np.ones(len(own))
        if depth < DEPTH:
            below = nodes.below + kt_block(*rest)
            weight = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
            weighted = np.logaddexp(own, below) - math.log(2)
        code, parent = np.unique(nodes.code & _mask(depth - 1, level if depth else 0), return_inverse=True)
        layers.append(Layer(parent, kept, weight, kt_zero(nodes.zeros, nodes.ones), kt_zero(*rest)))
        sums = (nodes.zeros, nodes.ones, weighted * kept, nodes.zeros * kept, nodes.ones * kept)
        nodes = Nodes(code, *(np.bincount(parent, values, len(code)) for values in sums))
    return layers, nodes


def descend(layers: list[Layer], mixed: np.ndarray) -> np.ndarray:
    """Mix the estimates on the way back.  ``mixed`` has three rows: the share
    left to longer contexts, what the shorter ones add, and the chance of a zero
    if no longer context has a node."""
    for layer in reversed(layers):
        share, added, chance = mixed[:, layer.parent]
        added = added + share * layer.weight * layer.own_zero
        share = share * (1 - layer.weight)
        mixed = np.stack([share, added, np.where(layer.kept, added + share * layer.rest_zero, chance)])
    return mixed


def _longest(gram: np.ndarray, n: np.ndarray, level: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The nodes of the longest contexts, each gram's place in them and its bit."""
    bit = gram >> 7 - level & 1
    code, place = np.unique(gram >> 8 - level, return_inverse=True)
    nothing = np.zeros(len(code))
    return Nodes(code, np.bincount(place, n * (1 - bit), len(code)), np.bincount(place, n * bit, len(code)), *[nothing] * 3), place, bit


def short_contexts(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, Nodes]]:
    """What the contexts of TOP bytes need to know of all longer ones."""
    depths = range(DEPTH, TOP, -1)
    totals = context_totals(gram >> 8, n, depths)
    for level in range(8):
        yield level, climb(level, depths, _longest(gram, n, level)[0], totals)[1]


def top_of_tree(nodes: list[Nodes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per decision the contexts of TOP bytes in order and their mixed estimates."""
    depths = range(TOP, -1, -1)
    totals = context_totals(nodes[0].code, nodes[0].zeros + nodes[0].ones, depths)
    start = np.array([[1.0], [0.0], [0.5]])
    return [(at.code, descend(climb(level, depths, at, totals)[0], start)) for level, at in enumerate(nodes)]


def code_lengths(gram: np.ndarray, n: np.ndarray, top: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Bits for the last byte of each gram after the ones before it."""
    depths = range(DEPTH, TOP, -1)
    totals = context_totals(gram >> 8, n, depths)
    bits = np.zeros(len(gram))
    for level, (codes, mixed) in enumerate(top):
        nodes, place, bit = _longest(gram, n, level)
        layers, above = climb(level, depths, nodes, totals)
        zero = descend(layers, mixed[:, np.searchsorted(codes, above.code)])[2][place]
        bits -= np.log2(np.where(bit, 1 - zero, zero))
    return bits


class Tally:
    """Counts of 64-bit codes, summed as they come."""

    def __init__(self) -> None:
        self.codes, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, codes: np.ndarray) -> None:
        self.waiting.append(codes)
        self.size += len(codes)
        if self.size > HELD // 2:
            self.merge()

    def merge(self) -> None:
        if not self.waiting:
            return
        new, times = np.unique(np.concatenate(self.waiting), return_counts=True)
        self.waiting, self.size = [], 0
        place = np.searchsorted(self.codes, new)
        old = np.zeros(len(new), bool)
        inside = place < len(self.codes)
        old[inside] = self.codes[place[inside]] == new[inside]
        self.counts[place[old]] += times[old]
        self.codes = np.insert(self.codes, place[~old], new[~old])
        self.counts = np.insert(self.counts, place[~old], times[~old])

    def passed_on(self, is_word: bool, trains: bool) -> Iterator[pa.RecordBatch]:
        """All counts so far as Arrow batches; the tally is empty afterwards."""
        self.merge()
        for start in range(0, len(self.codes), 1_000_000):
            codes, counts = (pa.array(values[start : start + 1_000_000]) for values in (self.codes, self.counts))
            kind = pa.array(np.full(len(codes), is_word))
            learned = counts if trains else pa.array(np.zeros(len(codes), np.int64))
            yield pa.RecordBatch.from_arrays([kind, codes, learned, counts], names=["is_word", "code", "n", "uses"])
        self.codes, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte of a modelled text behind the DEPTH bytes before it."""
    run = np.zeros(len(data) - DEPTH, np.int64)
    for place in range(DEPTH + 1):
        run <<= 8
        run |= data[place : len(data) - DEPTH + place]
    return run


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each training token, and of each DEPTH bytes with the next one
    in all texts: n in training, uses anywhere."""
    words, grams, others = Tally(), Tally(), Tally()
    for held_out, text in rows_of(batches, "held_out", "text"):
        data = modelled(text)
        if not held_out:
            words.add(token_hashes(data))
        (others if held_out else grams).add(_grams(data))
        for tally in (words, grams, others):
            if len(tally.codes) > HELD:
                yield from tally.passed_on(tally is words, tally is not others)
    yield from words.passed_on(True, True)
    yield from grams.passed_on(False, True)
    yield from others.passed_on(False, False)


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows of gram, n and uses, never parting contexts with the same end."""
    held, size, enough = [], 0, FAMILIES
    for batch in batches:
        held.append(np.stack([batch.column(name).to_numpy() for name in ("gram", "n", "uses")]))
        size += batch.num_rows
        if size >= enough:
            rows = np.concatenate(held, axis=1)
            family = rows[0] >> 8 & _mask(TOP + 1)
            last = np.searchsorted(family, family[-1])
            if last:
                yield rows[:, :last]
            held, size = [rows[:, last:]], size - last
            enough = 2 * size + FAMILIES
    if size:
        yield np.concatenate(held, axis=1)


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for gram, n, _ in _families(batches):
        for level, nodes in short_contexts(gram, n):
            columns = [np.full(len(nodes.code), level), *nodes]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["level", *Nodes._fields])


def _code_lengths(top):
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, n, uses in _families(batches):
            columns = gram, uses, code_lengths(gram, n, top.value)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["gram", "uses", "bits"])

    return lengths


def gram_code_lengths(grams: DataFrame) -> DataFrame:
    """gram, uses and bits for each gram, from the columns gram, n and uses."""
    family = F.shiftright("gram", 8).bitwiseAND(F.lit(_mask(TOP + 1)))
    families = grams.withColumn("family", family).repartition("family").sortWithinPartitions("family").select("gram", "n", "uses")
    sums = [F.sum(name).alias(name) for name in Nodes._fields[1:]]
    columns = "level long, code long, " + ", ".join(f"{name} double" for name in Nodes._fields[1:])
    # At most 2**(8 * TOP) contexts, whatever the size of the corpus.
    short = families.mapInArrow(_short_contexts, columns).groupBy("level", "code").agg(*sums).toArrow().to_pandas().sort_values("code")
    nodes = [Nodes(*(short.loc[short["level"] == level, name].to_numpy() for name in Nodes._fields)) for level in range(8)]
    top = grams.sparkSession.sparkContext.broadcast(top_of_tree(nodes))
    return stored(families.mapInArrow(_code_lengths(top), "gram long, uses long, bits double"), "gram-code-lengths")


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) * POWERS[0] >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def common_grams(lengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A hash table of up to COMMON much used grams and their bits.  Of those
    that meet in a slot, the most used one has it."""
    size = F.floor(F.log2("uses") * 16)
    least, total = None, 0
    for row in lengths.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > COMMON:
            break
        least = row["size"]
    keys, bits = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, np.float32)
    if least is not None:
        common = lengths.where(size >= least).select("gram", "uses", F.col("bits").cast("float").alias("bits")).toArrow().to_pandas().sort_values("uses")
        slots = _slots(common["gram"].to_numpy())
        keys[slots], bits[slots] = common["gram"].to_numpy(), common["bits"].to_numpy()
    return keys, bits


def _text_scores(model):
    numbers = [(name, pa.int64()) for name in ("n_tokens", "known")] + [(name, pa.float64()) for name in ("log_counts", "bits")]
    others = [(name, pa.list_(pa.int64())) for name in ("others", "times", "grams", "gram_times")]
    schema = pa.schema([("doc_order", pa.int64()), ("held_out", pa.bool_()), *numbers, *others])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        keys, bits, frequent, log_counts = model.value
        for doc_order, held_out, text in rows_of(batches, "doc_order", "held_out", "text"):
            data = modelled(text)
            tokens = token_hashes(data)
            place = np.searchsorted(frequent, tokens)
            known = frequent.take(place, mode="clip") == tokens if len(frequent) else np.zeros(len(tokens), bool)
            others = np.unique(tokens[~known], return_counts=True)
            found = log_counts[place[known]]
            grams = _grams(data)
            slots = _slots(grams)
            common = keys[slots] == grams
            length = bits[slots[common]].sum(dtype=np.float64)
            rare = np.unique(grams[~common], return_counts=True)
            yield doc_order, held_out, len(tokens), len(found), found.sum(), length, *others, *rare

    return lambda batches: batches_of(rows(batches), schema, 1_000)


def score_texts(docs: DataFrame, held_out: Callable[[Column], Column]) -> DataFrame:
    """Score every text with a model of those whose doc_id is not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that training has), train_tokens, base_score (log10 probability under
    add-one word frequencies) and score (log10 probability under the
    context tree).  Null counts as empty.
    """
    texts = identified_texts(docs).withColumn("held_out", held_out(doc_id_of_order()))
    tallies = texts.select("held_out", "text").mapInArrow(_tallies, "is_word boolean, code long, n long, uses long")
    counts = tallies.groupBy("is_word", "code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    counts = stored(counts, "token-and-gram-counts")
    words = counts.where("is_word").select(F.col("code").alias("other"), "n")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # No more than FREQUENT words can have this share of all tokens.
    frequent = words.where(F.col("n") >= max(1, tokens / FREQUENT)).orderBy("other").toArrow().to_pandas()
    lengths = gram_code_lengths(counts.where("NOT is_word").select(F.col("code").alias("gram"), "n", "uses"))
    known = frequent["other"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(np.float64) + 1)
    model = docs.sparkSession.sparkContext.broadcast((*common_grams(lengths), *known))
    columns = "doc_order long, held_out boolean, n_tokens long, known long, log_counts double, bits double, "
    columns += "others array<long>, times array<long>, grams array<long>, gram_times array<long>"
    scored = texts.mapInArrow(_text_scores(model), columns).withColumn("row_no", F.monotonically_increasing_id())
    scored = stored(scored, "text-scores")
    others = (
        scored.select("row_no", F.inline(F.arrays_zip(F.col("others").alias("other"), F.col("times").alias("times"))))
        .join(words, "other")
        .groupBy("row_no")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log_counts"))
    )
    rare = (
        scored.select("row_no", F.inline(F.arrays_zip(F.col("grams").alias("gram"), F.col("gram_times").alias("times"))))
        .join(lengths, "gram")
        .groupBy("row_no")
        .agg(F.sum(F.col("times") * F.col("bits")).alias("more_bits"))
    )
    zero = F.lit(0)
    base = F.col("log_counts") + F.coalesce("more_log_counts", zero) - F.col("n_tokens") * math.log10(tokens + vocabulary + 1)
    return scored.join(others, "row_no", "left").join(rare, "row_no", "left").select(
        doc_id_of_order(),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (-(F.col("bits") + F.coalesce("more_bits", zero)) / LOG2_10).alias("score"),
    )
