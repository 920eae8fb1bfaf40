import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from voltext.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain_collocations(rows, least, most):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    heavy = {key: a for key, a in counts.items() if a >= least}
    covered = {
        (key[0], *key[i : i + size])
        for key, around in heavy.items() for size in range(2, len(key) - 1) for i in range(1, len(key) - size + 1)
        if 100 * around >= 80 * heavy[(key[0], *key[i : i + size])]
    }
    found = []
    for (lang, *words), a in heavy.items():
        if len(words) > 1 and (lang, *words) not in covered:
            cuts = [(heavy[lang, *words[:k]], heavy[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            found.append((lang, " ".join(words), a, *cuts[k], totals[lang], score))
    result = []
    for lang in totals:
        ranked = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))
        result += [(lang, rank, *row[1:]) for rank, row in enumerate(ranked[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: skewed words, a frequent passage, two languages and odd rows."""
    pick = random.Random(4)
    words = ["the", "The", "of", "new", "york", "city", "é", "ÉA", "x\x0by", "a\xa0b", "hall"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(pick.choices(words, [40 // (i + 1) + 1 for i in range(len(words))], k=60)) for _ in range(150)]
    texts += ["new york city hall, the new york city hall\tis new. " * 9] * 12 + [None, "", " . ,", "the " * 400, "same", "same"]
    return [(i, text, ("en", "de", None)[i % 5 % 3], 1, "x") for i, text in enumerate(texts)]


@pytest.mark.parametrize("task_suffixes", [2_000_000, 1600])
def test_matches_a_plain_count(spark, rows, monkeypatch, task_suffixes):
    # A small task makes most words too frequent for one route.
    monkeypatch.setattr(collocations, "TASK_SUFFIXES", task_suffixes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sorted(map(tuple, collocations.collocations(docs, least=12, most=40).collect()))
    assert found == plain_collocations(rows, 12, 40) and len(found) > 60


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counting_phrases_does_not_hold_the_text_of_suffixes():
    size, held = 5_000, []

    def suffixes():
        start = pa.total_allocated_bytes()
        for _ in range(20):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(
                    (["en"] * size, ["uncommonly long words " + "x" * 100] * size, [2] * size, [3] * size, [1] * size),
                    collocations.SUFFIXES.remove(5),
                )],
                schema=collocations.SUFFIXES.remove(5),
            )
            held.append(pa.total_allocated_bytes() - start)

    found = [row for batch in collocations._count_phrases(30)(suffixes()) for row in batch.to_pylist()]
    assert {(row["phrase"][:15], row["words"], row["n"]) for row in found} == {("uncommonly long", 2, 20 * size), ("uncommonly long", 3, 20 * size)}
    assert max(held) < 5 * size * 125
