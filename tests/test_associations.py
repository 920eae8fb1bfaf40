"""Shared vocabulary estimates stay within their stated error."""

from __future__ import annotations

from itertools import combinations

import pytest

from tests.helpers import duckdb_rows
from voltext.plans import reports
from voltext.plans.reports_sql import TOKENS_CTE

FOLDER_WORDS = TOKENS_CTE + " SELECT DISTINCT CASE WHEN contains(file_name, '/') THEN split_part(file_name, '/', 1) ELSE '' END, word FROM tokens"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_overlap_within_two_percent(spark, data_root, folder):
    vocabularies: dict[str, set] = {}
    for name, word in duckdb_rows(FOLDER_WORDS, f"{data_root}/{folder}"):
        vocabularies.setdefault(name, set()).add(word)
    found = {(r[0], r[1]): tuple(r)[2:] for r in reports.vocabulary_overlap(spark, f"{data_root}/{folder}").collect()}
    assert set(found) == set(combinations(sorted(vocabularies), 2))
    for (a, b), estimates in found.items():
        first, second = vocabularies[a], vocabularies[b]
        exact = [len(first | second), len(first & second), len(first - second), len(second - first)]
        assert max(abs(e - x) for e, x in zip(estimates, exact)) <= 0.02 * exact[0]
