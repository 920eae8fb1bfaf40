"""The word counts of a changing collection equal a full recount after every
merge, however files and changes are split and ordered."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from voltext.plans.collection import merge_collection, read_collection_counts

# Made-up files; one has no words, one repeats another under its own name.
FILES = {"a.txt": ["one two", "two"], "b.txt": ["two three three"], "b (copy).txt": ["two three three"], "c.txt": ["  "], "d.txt": ["four"]}
CHANGES = [
    (2, "a.txt", "withdrawn"), (5, "a.txt", "restored"), (3, "b.txt", "restored"), (7, "b.txt", "withdrawn"),
    (4, "d.txt", "withdrawn"), (9, "d.txt", "withdrawn"), (6, "never arrived.txt", "withdrawn"), (8, "c.txt", "withdrawn"),
]


def recount(files: set, changes: set) -> Counter:
    last = {name: change for _, name, change in sorted(changes)}
    return Counter(w for f in files if last.get(f) != "withdrawn" for line in FILES[f] for w in line.split())


@pytest.mark.parametrize("seed", range(3))
def test_counts_equal_a_recount_after_every_merge(spark, scratch, seed):
    pick = random.Random(seed)
    events = [("file", name) for name in FILES] + [("change", change) for change in CHANGES]
    pick.shuffle(events)
    batches = [events[i::4] for i in range(4)]
    batches.append(pick.sample(events, 6))  # offered again
    files, changes = set(), set()
    for batch in batches:
        names = [event for kind, event in batch if kind == "file"]
        files.update(names)
        changes.update(event for kind, event in batch if kind == "change")
        rows = [(name, i, line) for name in names for i, line in enumerate(FILES[name])]
        lines = spark.createDataFrame(rows + rows[:1], "file_name string, line_no long, line string")
        new = spark.createDataFrame([e for k, e in batch if k == "change"], "change_no long, file_name string, change string")
        merge_collection(spark, f"{scratch}/table", lines if rows else None, new)
        found = {r.word: r.n for r in read_collection_counts(spark, f"{scratch}/table").collect()}
        assert found == recount(files, changes)


def test_no_merge_yet(spark, scratch):
    assert read_collection_counts(spark, f"{scratch}/table").count() == 0
