import hashlib
import re
from collections import defaultdict

from voltext.llm.exact_dedup import drop_exact_copies, exact_copies

# Made-up texts: copies with other white space, repeated rows, nulls.
ROWS = [
    (1, "a b"), (2, "a  b"), (3, "a\n\tb"), (4, "A b"), (5, None), (6, ""), (7, " "), (8, " "),
    (9, "x" * 200_000), (10, "x" * 200_000), (11, "dup"), (11, "dup"), (None, "dup"), (None, "alone"), (0, "a b "),
    (12, "same id"), (12, "other text"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        kept_left = 1
        for doc_id in ids:
            kept = doc_id == keep and kept_left > 0
            kept_left -= kept
            out.append((doc_id, keep, len(ids), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_matches_brute_force(documents):
    result = exact_copies(documents(ROWS))
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(row) for row in result.collect()), key=repr) == brute_force(ROWS)


def test_large_group_of_copies(documents):
    rows = [(i, "copy" if i % 2 else f"text {i}") for i in range(2000)]
    kept = [row.doc_id for row in exact_copies(documents(rows, 40)).where("kept").collect()]
    assert sorted(kept) == sorted([1, *range(0, 2000, 2)])


def test_filter_keeps_whole_rows(documents):
    docs = documents(ROWS)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    expected = [row[0] for row in brute_force(ROWS) if row[3]]
    assert sorted(map(repr, (row.doc_id for row in kept.collect()))) == sorted(map(repr, expected))


def test_empty_table(documents):
    assert exact_copies(documents(ROWS).where("false")).count() == 0
    assert drop_exact_copies(documents(ROWS).where("false")).count() == 0
