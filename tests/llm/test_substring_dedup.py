import hashlib

import numpy as np
import pytest

from voltext.llm import substring_dedup
from voltext.llm.substring_dedup import substring_dedup_summary

RNG = np.random.default_rng(11)


def fresh(n):
    return [f"w{x}" for x in RNG.integers(0, 500, n)]


# Made-up texts that share passages of different lengths in different places.
PASSAGE, OTHER = fresh(180), fresh(60)
LONG = fresh(3000)
ROWS = (
    [(i, " ".join(fresh(30) + PASSAGE[i * 3 : i * 3 + 60 + i] + fresh(i % 40))) for i in range(1, 30)]
    + [(40 + i, "\n".join(fresh(i) + OTHER[: 45 + i] + fresh(5))) for i in range(12)]
    + [(60, " ".join(PASSAGE)), (61, " ".join(PASSAGE + PASSAGE)), (62, None), (63, ""), (64, "short text")]
    + [(65, " ".join(OTHER)), (65, " ".join(OTHER)), (65, " ".join(OTHER + PASSAGE)), (None, " ".join(OTHER))]
    + [(70, "la " * 300), (71, "la " * 90), (72, " ".join(LONG)), (73, " ".join(LONG[500:2500])), (0, " ".join(LONG[1000:1049]))]
)


def brute_force(window=50):
    order = lambda doc_id: 2**63 - 1 if doc_id is None else doc_id
    first = {}
    for doc_id, text in ROWS:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, 2**63), order(doc_id))
    out = []
    for doc_id, text in ROWS:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < order(doc_id):
                gone |= set(range(i, i + window))
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def result(docs):
    return sorted((tuple(row) for row in substring_dedup_summary(docs).collect()), key=repr)


def test_matches_brute_force(documents):
    expected = brute_force()
    assert result(documents(ROWS)) == expected
    assert 20 < sum(row[2] > 0 for row in expected) < len(ROWS)


def test_sliding_minimum():
    values = RNG.integers(0, 1000, 400)
    for width in (1, 2, 7, 45):
        assert substring_dedup.sliding_minimum(values, width).tolist() == [
            min(values[i : i + width]) for i in range(len(values) - width + 1)
        ]


@pytest.mark.parametrize("chunk", [100, 777])
def test_chunks_of_a_long_text_cover_every_window(monkeypatch, chunk):
    monkeypatch.setattr(substring_dedup, "CHUNK", chunk)
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_order": [1], "text_key": [2], "text": [" ".join(LONG).encode()]})
    starts = []
    for part in substring_dedup._segments(50)(iter([batch])):
        for first, windows in zip(part["first"].to_pylist(), part["windows"].to_pylist()):
            starts += range(first, first + windows)
    assert starts == list(range(len(LONG) - 49))


def test_empty_table(documents):
    assert result(documents(ROWS).where("false")) == []
