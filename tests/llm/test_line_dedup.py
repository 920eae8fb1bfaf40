import hashlib
from collections import defaultdict

from voltext.llm.line_dedup import line_dedup_summary

SPACE = " \t\n\x0b\x0c\r"
# Made-up texts with shared, short, repeated and empty lines.
ROWS = [
    (3, "Subscribe to our newsletter\nunique line three\nshort"),
    (1, "subscribe to our NEWSLETTER  \nsubscribe to our newsletter\nshort"),
    (2, "\tSubscribe to our newsletter\r\nunique line two here\n"),
    (4, None), (5, ""), (6, "\n\n"), (7, "äääääääää\nten code p"), (8, "äääääääää\nten code p"),
    (9, "repeated row line\nkept"), (9, "repeated row line\nkept"), (10, "repeated row line\nother line"),
    (None, "subscribe to our newsletter"), (11, "\n".join(f"long text line {i}" for i in range(5000))),
    (12, "long text line 77\nlong text line 78"),
]


def key(line):
    line = line.strip(SPACE)
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


def brute_force(rows):
    holders = defaultdict(set)
    order = lambda doc_id: 2**63 - 1 if doc_id is None else doc_id
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == order(doc_id)]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out.append((doc_id, len(lines), len(lines) - len(kept), digest))
    return sorted(out, key=repr)


def result(docs):
    return sorted((tuple(row) for row in line_dedup_summary(docs).collect()), key=repr)


def test_matches_brute_force(documents):
    assert result(documents(ROWS)) == brute_force(ROWS)


def test_line_that_spans_many_partitions(spark, documents):
    rows = [(i, f"the very same line\nown line number {i}") for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert result(documents(rows)) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table(documents):
    assert result(documents(ROWS).where("false")) == []
