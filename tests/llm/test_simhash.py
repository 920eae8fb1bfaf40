from collections import defaultdict

import numpy as np
import xxhash

from voltext.llm import simhash

BASE = " ".join(f"word{i}" for i in range(400))
# Made-up texts: near copies that differ in a few words, odd rows.
ROWS = [(i, BASE.replace(f"word{i * 7} ", f"other{i} ")) for i in range(10, 40)] + [
    (1, "one two three four"), (2, "One  TWO\nthree four"), (3, None), (4, ""), (5, " \n"), (6, "single"), (7, "two words"),
    (8, "repeated row text"), (8, "repeated row text"), (9, "a different text"), (9, "with the same id"),
    (None, BASE), (50, BASE),
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows, prints):
    order = [2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    first = defaultdict(lambda: 2**63)
    for g, o in zip(group, order):
        first[g] = min(first[g], o)
    return sorted(((rows[i][0], f"{prints[i]:016x}", first[g]) for i, g in enumerate(group)), key=repr)


def test_matches_brute_force(documents):
    result = simhash.near_duplicates(documents(ROWS))
    expected = brute_force(ROWS, [fingerprint(text) for _, text in ROWS])
    assert sorted((tuple(row) for row in result.collect()), key=repr) == expected
    assert len({row[2] for row in expected}) < len(ROWS) - 20


def test_filter_keeps_one_of_each_group(documents):
    docs = documents(ROWS)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    expected = {row[2] for row in brute_force(ROWS, [fingerprint(text) for _, text in ROWS])}
    ids = [row.doc_id for row in kept.collect()]
    # Two different texts have the doc_id 9, and each leads a group of its own.
    assert sorted(ids) == sorted([*expected, 9])


def test_dense_file_is_split_and_loses_no_link(spark):
    rng = np.random.default_rng(3)
    low = rng.choice(2**14, 3000, replace=False).astype(np.int64)
    frame = spark.createDataFrame([(int(x), i) for i, x in enumerate(low)], "fingerprint long, doc_order long")
    groups = {row.fingerprint: row.first_doc for row in simhash.fingerprint_groups(frame, 1).collect()}
    present, order = set(low.tolist()), {int(x): i for i, x in enumerate(low)}
    seen = {}
    for start in present:
        if start in seen:
            continue
        stack, members = [start], {start}
        while stack:
            x = stack.pop()
            for bit in range(14):
                if (y := x ^ (1 << bit)) in present and y not in members:
                    members.add(y)
                    stack.append(y)
        seen |= dict.fromkeys(members, min(order[m] for m in members))
    assert groups == seen


def test_near_pairs_matches_bit_counts():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    prints[10:40] = prints[5] ^ rng.integers(0, 16, 30, dtype=np.uint64)
    for radius in (0, 1, 2, 3, 5):
        found = {(int(i), int(j)) for i, j in zip(*simhash.near_pairs(prints, radius))}
        assert found == {
            (i, j) for i in range(300) for j in range(i + 1, 300) if int(prints[i] ^ prints[j]).bit_count() <= radius
        }


def test_empty_table(documents):
    assert simhash.near_duplicates(documents(ROWS).where("false")).count() == 0
    assert simhash.drop_near_duplicates(documents(ROWS).where("false")).count() == 0
