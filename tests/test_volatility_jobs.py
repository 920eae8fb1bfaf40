"""The report job on made-up volatility files: every report size, the skipped
lines, sorted part files, existing folders, and numbering across partitions."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from voltext.functions.formatting import HIGHEST_HEADING, LOWEST_HEADING, REPORT_SPACER
from voltext.operators.ranking import highest_k, lowest_k, rank_by_volatility
from voltext.plans import jobs
from voltext.sources.sinks import write_key_values


def made_up_ranking(n: int) -> list[tuple[str, float]]:
    """Symbols by rising volatility, with ties and values of 10 and more."""
    return [(f"S{i:03d}", (i // 2 + 1) * 0.7) for i in range(n)]


def write_entries(folder: str, entries: list[tuple[str, float]], *bad: str) -> None:
    os.makedirs(folder)
    lines = [f"{symbol}\t{volatility:.9f}" for symbol, volatility in entries] + list(bad)
    random.Random(3).shuffle(lines)
    for part in range(2):
        with open(f"{folder}/part-r-{part:05d}", "w") as file:
            file.writelines(f"{line}\n" for line in lines[part::2])


@pytest.mark.parametrize("n", [0, 1, 10, 11, 19, 20, 45])
def test_report_sizes(spark, scratch, n):
    entries = made_up_ranking(n)
    write_entries(f"{scratch}/stage", entries)
    lines = [r.line for r in jobs.extremes_report_job(spark, f"{scratch}/stage", f"{scratch}/report").orderBy("line_no").collect()]
    text = [f"{symbol}\t{volatility:.9f}" for symbol, volatility in entries]
    expected = [REPORT_SPACER, LOWEST_HEADING, *text[:10]] if n else []
    if n > 10:
        expected += [REPORT_SPACER, HIGHEST_HEADING, *text[max(10, n - 10) :]]
    assert lines == expected


def test_skipped_lines_are_counted(spark, scratch):
    write_entries(f"{scratch}/stage", made_up_ranking(3), "A\tNaN", "B\t0.12.3", "C\t", "no tab", "\t0.5")
    jobs.extremes_report_job(spark, f"{scratch}/stage", f"{scratch}/report")
    assert spark.read.parquet(f"{scratch}/report-skipped").collect() == [(3,)]
    assert spark.read.parquet(f"{scratch}/report-quarantine").count() == 5
    with pytest.raises(FileExistsError):
        jobs.extremes_report_job(spark, f"{scratch}/stage", f"{scratch}/report")


def test_part_files_are_sorted_by_key(spark, scratch):
    rows = spark.createDataFrame([(f"k{i * 37 % 100:02d}", i) for i in range(100)], "key string, n long")
    write_key_values(rows, f"{scratch}/out", F.col("key"), F.col("n").cast("string"), partitions=3)
    files = [open(path).read().splitlines() for path in glob.glob(f"{scratch}/out/part-*")]
    assert len(files) > 1 and sum(map(len, files)) == 100 and all(lines == sorted(lines) for lines in files)


@pytest.mark.parametrize("order", ["numeric", "text"])
def test_numbering_across_partitions(spark, order):
    entries = made_up_ranking(600)
    eligible = spark.createDataFrame(entries, "symbol string, volatility double").repartition(7)
    key = (lambda e: (round(e[1], 9), e[0])) if order == "numeric" else (lambda e: (f"{e[1]:.9f}", e[0]))
    expected = [(pos, symbol) for pos, (symbol, _) in enumerate(sorted(entries, key=key), 1)]
    pairs = lambda df: sorted((r.pos, r.symbol) for r in df.collect())
    assert pairs(rank_by_volatility(eligible, order)) == expected
    assert pairs(lowest_k(eligible, 10, order)) == expected[:10]
    assert pairs(highest_k(eligible, 10, order)) == expected[-10:]
