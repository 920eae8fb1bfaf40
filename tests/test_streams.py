"""Streams over a few made-up arrivals, stopped after the first and resumed."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same_rows
from voltext.operators.returns import returns_from_prices
from voltext.session import ROCKS_DB
from voltext.sources.prices import read_prices
from voltext.streaming import prices as streams
from voltext.streaming import words as word_streams

DAY = dt.datetime(2024, 1, 1)
# The second arrival corrects a day, repeats a line, and brings January lines after the month has closed.
ARRIVALS = [
    [(1, "2024-01-02,10", 2), (2, "2024-01-30,12", 30), (3, "2024-13-01,5", 30), (4, "2024-02-20,8", 51)],
    [(4, "2024-02-20,8", 51), (5, "2024-01-03,99", 52), (6, "2024-01-31,11", 53), (7, "2024-02-21,x", 53), (8, "2024-02-20,9", 54)],
]


@pytest.fixture()
def deliver(spark, scratch):
    """Write one arrival to the source folder."""

    def write(number: int) -> None:
        rows = [("AA.csv", line_no, line, DAY + dt.timedelta(days=day)) for line_no, line, day in ARRIVALS[number]]
        spark.createDataFrame(rows, streams.PRICE_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")

    return write


def run(queries) -> None:
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None


def test_returns_and_quarantine_follow_the_arrivals(spark, scratch, deliver):
    for number in range(len(ARRIVALS)):
        deliver(number)
        lines = streams.read_price_line_stream(spark, f"{scratch}/source")
        run(streams.stream_returns_and_quarantine(lines, f"{scratch}/returns", f"{scratch}/bad", f"{scratch}/checkpoint"))
        found = streams.current_rows(spark, f"{scratch}/returns", ["symbol", "year_month"])
        expected = returns_from_prices(read_prices(spark.read.parquet(f"{scratch}/source")))
        assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()])
        assert {r.line_no for r in spark.read.parquet(f"{scratch}/bad").collect()} == ({3}, {3, 7})[number]


def test_late_lines_go_to_their_own_output(spark, scratch, deliver):
    for number in range(len(ARRIVALS)):
        deliver(number)
        lines = streams.read_price_line_stream(spark, f"{scratch}/source")
        run([streams.stream_watermarked_returns(lines, f"{scratch}/returns", f"{scratch}/checkpoint")])
    found = streams.current_rows(spark, f"{scratch}/returns", ["symbol", "year_month"]).orderBy("year_month").collect()
    assert_same_rows([tuple(r) for r in found], [("AA", "2024-01", 0.2, 2), ("AA", "2024-02", 0.0, 0)])
    late = spark.read.parquet(streams.late_lines_dir(f"{scratch}/returns"))
    assert {(r.symbol, r.year_month, r.file_name, r.line_no) for r in late.collect()} == {("AA", "2024-01", "AA.csv", n) for n in (5, 6)}


def test_word_counts_and_volatility(spark, scratch, deliver):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
    for number in range(len(ARRIVALS)):
        deliver(number)
        lines = streams.read_price_line_stream(spark, f"{scratch}/source")
        run([streams.stream_volatility(lines, f"{scratch}/volatility", f"{scratch}/checkpoint-v")])
        run([word_streams.stream_word_count(lines.select("file_name", "line_no", "line"), f"{scratch}/words", f"{scratch}/checkpoint-w")])
    eligible = streams.eligible_from_changelog(spark, f"{scratch}/volatility").collect()
    # January rises from 10 to 11, February stays at 9.
    assert_same_rows([tuple(r) for r in eligible], [("AA", 0.070710678)])
    counts = {r.word: r.n for r in streams.current_rows(spark, f"{scratch}/words", ["word"]).collect()}
    assert counts == {line: 1 for arrival in ARRIVALS for _, line, _ in arrival}
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
