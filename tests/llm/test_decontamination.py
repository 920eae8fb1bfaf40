import hashlib
import re

import numpy as np

from voltext.llm.decontamination import contamination, drop_contaminated

RNG = np.random.default_rng(5)
# Made-up words: few enough that short runs are often shared by chance.
VOCABULARY = ["the", "of", "and", "It", "Élan", "élan", "stop", "x1", "日本", "go"]


def text(n):
    return " ".join(RNG.choice(VOCABULARY, n))


ITEMS = [(i, text(int(RNG.integers(10, 40)))) for i in range(12)] + [
    (20, "two words"), (21, "Single"), (22, None), (23, ""), (24, "one more short item here"), (25, "... !"),
]
ITEMS += [ITEMS[0], (30, ITEMS[1][1]), (9, "a second text with the id nine has ten words")]
ROWS = [(i, text(int(RNG.integers(0, 300)))) for i in range(60)] + [
    (100, "start " + ITEMS[2][1] + " end"), (101, ITEMS[3][1].upper().replace(" ", ", ")), (102, "say two-words; single!"),
    (103, None), (104, ""), (105, " ".join(ITEMS[4][1].split()[:9]) + " zzz"), (106, " ".join(ITEMS[4][1].split()[:10])),
    (107, "nothing here"), (107, "one more short item here"), (107, "nothing here"), (None, ITEMS[5][1]),
    (108, "filler word " * 20_000 + ITEMS[6][1]),
]


def words(value):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force():
    windows = {}
    for item_id, value in ITEMS:
        item = words(value)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            windows.setdefault(tuple(item[i : i + size]), set()).add(str(item_id))
    out = []
    for doc_id, value in ROWS:
        doc, hit, items = words(value), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(doc) - size + 1):
                if found := windows.get(tuple(doc[i : i + size])):
                    items |= found
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        out.append((doc_id, len(doc), len(hit), len(items), digest, bool(hit)))
    return sorted(out, key=repr)


def benchmark_table(spark, rows=ITEMS):
    return spark.createDataFrame([(*row, "extra") for row in rows], "item_id long, text string, gram string")


def test_matches_brute_force(spark, documents):
    expected = brute_force()
    result = contamination(documents(ROWS), benchmark_table(spark))
    assert sorted((tuple(row) for row in result.collect()), key=repr) == expected
    assert any(row[5] for row in expected) and not all(row[5] for row in expected)


def test_join_without_broadcast_gives_the_same(spark, documents):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = contamination(documents(ROWS), benchmark_table(spark)).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, result), key=repr) == brute_force()


def test_capital_sigma_before_punctuation_is_found(spark, documents):
    docs = documents([(1, "ΟΔΟΣ.ΑΒ"), (2, "ΟΔΟΣ'ΑΒ"), (3, "ΟΔΟΣ ΑΒ"), (4, "οδος.αβ")])
    found = contamination(docs, benchmark_table(spark, [(1, "ΟΔΟΣ")])).where("contaminated").collect()
    assert {row.doc_id for row in found} == {1, 2, 3}


def test_filter_keeps_clean_documents_whole(spark, documents):
    docs = documents(ROWS)
    kept = drop_contaminated(docs, benchmark_table(spark))
    assert kept.columns == docs.columns
    clean = [row[0] for row in brute_force() if not row[5]]
    assert sorted(map(repr, (row.doc_id for row in kept.collect()))) == sorted(map(repr, clean))


def test_runs_no_python(spark, documents):
    plan = contamination(documents(ROWS), benchmark_table(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_empty_tables(spark, documents):
    docs, items = documents(ROWS), benchmark_table(spark)
    assert contamination(docs.where("false"), items).count() == 0
    assert contamination(docs, items.where("false")).where("contaminated").count() == 0
