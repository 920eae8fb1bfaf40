"""Language identification by prediction with partial matching (PPM).

Every language has byte statistics for contexts of up to three symbols.  A
symbol costs its code length in the longest context that has seen it, plus
the cost of each escape to a shorter one; after training the statistics are
frozen.  All costs are worked out beforehand into one table with a row per
context, so scoring is one lookup per byte and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import batches_of, rows_of

ORDER = 3
LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case and all bytes of longer characters; the rest is a space.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint8)
CHUNK = 1 << 17


def folded(text: bytes) -> np.ndarray:
    return FOLD[np.frombuffer(b" " * ORDER + text + b" ", np.uint8)]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
    held: dict[str, list[np.ndarray]] = {}
    for lang, text in rows_of(batches, "lang", "text"):
        symbols = folded(text).astype(np.int64)
        held.setdefault(lang, []).append(symbols[:-3] << 24 | symbols[1:-2] << 16 | symbols[2:-1] << 8 | symbols[3:])
        if len(held[lang]) == 500:
            yield from _counted(lang, held.pop(lang), schema)
    for lang, grams in held.items():
        yield from _counted(lang, grams, schema)


def _counted(lang: str, grams: list[np.ndarray], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    values, counts = np.unique(np.concatenate(grams), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values)), pa.array(values), pa.array(counts)], schema=schema)


@dataclass
class LanguageModel:
    languages: list[str]
    symbol: np.ndarray  # of each byte; 0 for bytes never seen
    context: np.ndarray  # row of the longest known context, by three symbols
    costs: np.ndarray  # bits, by row and symbol, for each language

    def bits(self, text: bytes) -> np.ndarray:
        """The code length of a text in each language."""
        symbols, size = self.symbol[folded(text)], int(self.symbol.max()) + 1
        total = np.zeros(len(self.languages))
        for start in range(0, len(symbols) - ORDER, CHUNK):
            s = symbols[start : start + CHUNK + ORDER]
            rows = self.context[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            total += self.costs[rows * size + s[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: bytes | None) -> tuple[str, float]:
        if text is None or not self.languages or not LETTER.search(text.decode("utf-8", "replace")):
            return "und", 0.0
        bits = self.bits(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def build_model(languages: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray, least: int = 3) -> LanguageModel:
    """The cost table from counts of four-symbol grams; contexts seen fewer
    than ``least`` times are left to the shorter one."""
    parts = np.stack([gram >> shift & 255 for shift in (24, 16, 8, 0)])
    seen = np.unique(parts)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, n_lang = len(seen) + 1, len(languages)
    parts = symbol[parts]
    costs = np.full((1, size, n_lang), np.log2(size))
    row_of = np.zeros(1, np.int64)  # by context, for the order before
    tables = []
    for order in range(ORDER + 1):
        context = np.zeros(len(gram), np.int64)
        for part in parts[ORDER - order : ORDER]:
            context = context * size + part
        known, place, = np.unique(context, return_inverse=True)
        keep = np.bincount(place, count) >= (least if order else 0)
        known, place = known[keep], np.where(keep, np.cumsum(keep) - 1, -1)[place]
        mine = place >= 0
        counts = np.zeros((len(known), size, n_lang))
        np.add.at(counts, (place[mine], parts[ORDER][mine], lang[mine]), count[mine])
        shorter = costs[row_of[known % max(1, size ** (order - 1))]] if order else np.broadcast_to(costs[0], counts.shape)
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = shorter + np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            own = np.where(counts > 0, np.log2((total + kinds) / counts), escaped)
        base = sum(len(table) for table in tables)
        longer = row_of[np.arange(size**order) % max(1, size ** (order - 1))] if order else np.zeros(1, np.int64)
        longer[known] = base + np.arange(len(known))
        tables.append(own.astype(np.float32))
        row_of, costs = longer, np.concatenate(tables)
    return LanguageModel(languages, symbol, row_of.astype(np.int32), costs.reshape(-1, n_lang))


def train(docs: DataFrame, per_language: int = 2_000) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, chosen by
    a hash of their doc_id; rows without text or lang teach nothing."""
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    counts = (
        labelled.where(drawn).select("lang", F.col("text").cast("binary").alias("text"))
        .mapInArrow(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    return build_model(languages, np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["gram"].to_numpy(), counts["n"].to_numpy())


def _predictions(model):
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())])
    rows = lambda batches: (
        (doc_id, held_out, *model.value.predict(text)) for doc_id, held_out, text in rows_of(batches, "doc_id", "held_out", "text")
    )
    return lambda batches: batches_of(rows(batches), schema)


def identify_languages(docs: DataFrame, held_out: Column, per_language: int = 2_000) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, the probability of
    that language when all are equally likely beforehand.

    Rows where ``held_out`` is true teach nothing.  A text that is null or has
    no letter is ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(~held_out), per_language))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_predictions(model), "doc_id long, held_out boolean, lang_pred string, score double")
