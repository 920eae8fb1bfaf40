"""Benchmark decontamination by winnowed fingerprints.

A fingerprint is the smallest hash of ``GRAM`` neighbouring words in a window
of ``WINDOW`` words.  A window that stands in a document and in a benchmark
item picks the same words in both, so joining the fingerprints finds every
shared window.  Each hit is then extended word by word to both sides, and
counts if the shared run is long enough.  Items shorter than a window are
looked up whole.

Everything is built from Spark's own functions.  A sliding minimum over seven
places takes three passes: over two, over four, and over two overlapping
fours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import NO_DOC_ID, text_or_empty, unused_name

WINDOW = 10
GRAM = 4
REACH = WINDOW - GRAM
#: A fingerprint packs 33 bits of hash above a 30-bit word position.
POSITION_BITS = 30
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def exact_words(text: Column) -> Column:
    """The words of a text with A-Z (only) in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def folded(text: Column) -> Column:
    """Full lower case in which no letter depends on its neighbours.  Only the
    capital sigma would: it has another small letter at the end of a word."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def folded_words(text: Column) -> Column:
    """As many words, in full lower case: much faster to make, and equal
    wherever the exact words are.  Good enough to find candidates."""
    return F.regexp_extract_all(folded(text), F.lit(WORD), F.lit(0))


def _from(values: str, place: int) -> Column:
    return F.slice(values, place, F.greatest(F.size(values), F.lit(1)))


def _grams(texts: DataFrame, length: int) -> DataFrame:
    """Turn the column words into ``grams``: at each place the hash of
    ``length`` words, packed with the place.  Places near the end hold
    hashes of fewer words."""
    texts = texts.withColumn("grams", F.transform("words", lambda word: F.xxhash64(word)))
    done = 1
    while done < length:
        step = min(done, length - done)
        following = _from("grams", step + 1)
        texts = texts.withColumn("grams", F.zip_with("grams", following, lambda a, b: F.xxhash64(a, b)))
        done += step
    packed = lambda gram, place: F.shiftleft(F.shiftrightunsigned(gram, 31), POSITION_BITS).bitwiseOR(place.cast("long"))
    return texts.withColumn("grams", F.transform("grams", packed))


def _winnowed(texts: DataFrame) -> DataFrame:
    """Turn the column words into ``grams``: the distinct fingerprints."""
    texts = _grams(texts, GRAM)
    for step in (1, 2, 3):
        smaller = F.zip_with("grams", _from("grams", step + 1), lambda a, b: F.least(a, b))
        texts = texts.withColumn("grams", smaller)
    windows = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    return texts.withColumn("grams", F.array_distinct(F.slice("grams", 1, windows)))


def _placed(texts: DataFrame, *carried: str) -> DataFrame:
    """One row per fingerprint: gram and place beside the carried columns.

    The outer form gives a row of nulls for a text without fingerprints, which
    joins with nothing.  With the plain form, Spark would first filter on the
    size of the array and compute every step of it many times over.
    """
    return texts.select(*carried, F.explode_outer("grams").alias("packed")).select(
        *carried,
        F.shiftright("packed", POSITION_BITS).alias("gram"),
        F.col("packed").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int").alias("place"),
    )


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """One row per distinct word sequence with its sorted item_ids."""
    text = text_or_empty()
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), exact_words(text).alias("exact"))
        .where("size(exact) > 0")
        .groupBy("exact")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("words", F.transform("exact", folded))
    )


def _hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Per document the places where it shares a fingerprint with an item:
    doc_order, text_key and hits (place, core, the item's words before it,
    nearest first, and after it, and the run length that counts)."""
    long_items = _placed(_winnowed(items.where(F.size("words") >= WINDOW)), "exact", "item_ids").select(
        "gram",
        "item_ids",
        F.slice("exact", F.col("place") + 1, GRAM).alias("core"),
        F.reverse(F.slice("exact", F.greatest(F.col("place") - REACH, F.lit(0)) + 1, F.least("place", F.lit(REACH)))).alias("before"),
        F.slice("exact", F.col("place") + GRAM + 1, REACH).alias("after"),
        F.lit(WINDOW).alias("needed"),
    )
    places = [_placed(_winnowed(texts), "doc_order", "text_key").join(long_items, "gram")]
    short = items.where(F.size("words") < WINDOW)
    nothing = F.expr("array()").cast("array<string>")
    # At most nine lengths, whatever the size of the benchmark.
    for (length,) in short.select(F.size("words")).distinct().collect():
        whole = _placed(_grams(short.where(F.size("words") == length), length), "exact", "item_ids").where("place = 0")
        whole = whole.select(
            "gram", "item_ids", F.col("exact").alias("core"), nothing.alias("before"), nothing.alias("after"), F.lit(length).alias("needed")
        )
        places.append(_placed(_grams(texts, length), "doc_order", "text_key").join(whole, "gram"))
    found = places[0]
    for more in places[1:]:
        found = found.unionByName(more)
    hit = F.struct("place", "core", "before", "after", "needed", "item_ids")
    return found.groupBy("doc_order", "text_key").agg(F.collect_set(hit).alias("hits"))


def _shared(words: Column, others: Column) -> Column:
    """How many words from the start are the same."""
    same = F.zip_with(words, others, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False).cast("int")
    return F.when(differs > 0, differs - 1).otherwise(F.size(same))


def _extended(words: Column, hit: Column) -> Column:
    """The run of words around a hit that document and item share; null if it
    is too short."""
    place, size = hit["place"], F.size(hit["core"])
    before = F.reverse(F.slice(words, F.greatest(place - REACH, F.lit(0)) + 1, F.least(place, F.lit(REACH))))
    left = F.when(F.size(hit["before"]) > 0, _shared(before, hit["before"])).otherwise(0)
    right = F.when(F.size(hit["after"]) > 0, _shared(F.slice(words, place + size + 1, REACH), hit["after"])).otherwise(0)
    run = F.struct((place - left).alias("first"), (place + size + right - 1).alias("last"), hit["item_ids"].alias("item_ids"))
    return F.when((F.slice(words, place + 1, size) == hit["core"]) & (left + size + right >= hit["needed"]), run)


def _with_runs(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, str]:
    """The documents with one more column, named second: the shared runs."""
    order, key, hits, runs = (unused_name(docs, name) for name in ("doc_order", "text_key", "hits", "runs"))
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID))
    text_key = F.xxhash64(text_or_empty())
    texts = docs.select(
        doc_order.alias("doc_order"), text_key.alias("text_key"), folded_words(text_or_empty()).alias("words")
    )
    found = _hits(texts, _benchmark_items(benchmark)).toDF(order, key, hits)
    marked = docs.withColumns({order: doc_order, key: text_key}).join(found, [order, key], "left")
    words = unused_name(marked, "words")
    marked = marked.withColumn(words, F.when(F.col(hits).isNotNull(), exact_words(text_or_empty())))
    extended = F.transform(hits, lambda hit: _extended(F.col(words), hit))
    return marked.withColumn(runs, F.filter(extended, lambda run: run.isNotNull())), runs


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a shared window),
    n_items, items_sha256 (of the sorted, comma-joined ids of those items)
    and contaminated.

    Words are runs of digits, letters and all characters beyond ASCII.  Null
    and empty texts have none.  An item that repeats counts once; one without
    an item_id marks words but is not counted.
    """
    marked, runs = _with_runs(docs, benchmark)
    hit_words = F.array_distinct(F.flatten(F.transform(runs, lambda run: F.sequence(run["first"], run["last"]))))
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.transform(runs, lambda run: run["item_ids"]))))
    return (
        marked.select(
            "doc_id",
            F.size(folded_words(text_or_empty())).cast("long").alias("n_words"),
            F.coalesce(F.size(hit_words), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(item_ids, F.expr("array()").cast("array<string>")).alias("items"),
        )
        .withColumn("n_items", F.size("items").cast("long"))
        .select(
            "doc_id",
            "n_words",
            F.greatest("n_hit", F.lit(0)).alias("n_hit"),
            "n_items",
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, unchanged."""
    marked, runs = _with_runs(docs, benchmark)
    return marked.where(F.coalesce(F.size(runs), F.lit(0)) <= 0).select(*docs.columns)
