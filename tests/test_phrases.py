"""Phrase search equals a scan of the text, on made-up files."""

from __future__ import annotations

import random

import pytest

from voltext.operators import phrases


def scan(files: dict[str, list[str]], wanted: list[str]) -> set:
    found = set()
    for name, lines in files.items():
        sequence = [(w, 3 * i, j) for i, line in enumerate(lines) for j, w in enumerate(line.split(), 1)]
        for phrase in wanted:
            parts = phrase.split()
            for at in range(len(sequence) - len(parts) + 1):
                if parts and [w for w, *_ in sequence[at : at + len(parts)]] == parts:
                    found.add((" ".join(parts), name, *sequence[at][1:]))
    return found


@pytest.mark.parametrize("block_lines", [7, 100_000])
def test_search_equals_a_scan(spark, scratch, monkeypatch, block_lines):
    monkeypatch.setattr(phrases, "BLOCK_LINES", block_lines)
    pick = random.Random(6)
    files = {
        f"f{i}.txt": [" ".join(pick.choices(["a", "b", "A", "ab", "É", "x,"], [9, 5, 2, 2, 1, 1], k=pick.choice([0, 1, 4]))) for _ in range(30)]
        for i in range(5)
    }
    files["run.txt"] = ["a a", "", "a", "a a"]
    # Line numbers have gaps.
    rows = [(name, 3 * i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    phrases.write_phrase_index(spark.createDataFrame(rows, "file_name string, line_no long, line string"), f"{scratch}/index")
    wanted = ["a a", "a b", "b\t a", "a a a", "É x,", "A ab a b", "ab", "nowhere a", "", " "]
    index = phrases.read_phrase_index(spark, f"{scratch}/index")
    found = phrases.find_phrases(index, spark.createDataFrame([(w,) for w in wanted + wanted[:2]], "phrase string")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == scan(files, wanted)


def test_frequent_words_do_not_multiply_the_search(spark, scratch):
    """Phrases whose words are all frequent are looked up whole: the index
    holds the words after each token, also across line ends and blocks."""
    rows = [("f", 1, "a b"), ("f", 2, " "), ("f", 50_000, "c"), ("f", 90_000, "a"), ("f", 90_000, "a")]
    phrases.write_phrase_index(spark.createDataFrame(rows, "file_name string, line_no long, line string"), f"{scratch}/index")
    found = phrases.read_phrase_index(spark, f"{scratch}/index").select("word", "next", "after", "place").orderBy("place")
    assert [tuple(r) for r in found.collect()] == [("a", "b", "c", 1), ("b", "c", "a", 2), ("c", "a", None, 3), ("a", None, None, 4)]
