"""The stored price table and word-count table: one-shot load against SQL,
and batch merges that must not depend on the batch split or repetition."""

from __future__ import annotations

import datetime as dt
import shutil
import uuid

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from voltext.operators.splits import split_adjusted
from voltext.plans import tables
from voltext.plans.tables_sql import TABLE_SQL

LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_table_load_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    actual = [tuple(r) for r in tables.price_table_load(spark, path).collect()]
    assert_same_rows(actual, duckdb_rows(TABLE_SQL["price_table_load"], path))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_split_adjusted_prices_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    actual = [tuple(r) for r in tables.split_adjusted_prices(spark, path).collect()]
    assert_same_rows(actual, duckdb_rows(TABLE_SQL["split_adjustment_job"], path))


def test_only_missing_splits_change_prices(spark):
    """Made-up prices: A halves on the 3rd without adjustment, B is adjusted,
    and A's first record of the split has a wrong factor."""
    prices = spark.createDataFrame(
        [(s, dt.date(2024, 1, day), p) for s, day, p in [("A", 1, 10.0), ("A", 2, 12.0), ("A", 4, 6.0), ("B", 2, 5.0), ("B", 3, 5.1)]],
        "symbol string, trade_date date, adj_close double",
    )
    events = spark.createDataFrame(
        [(1, "A", dt.date(2024, 1, 3), 20.0), (2, "A", dt.date(2024, 1, 3), 0.5), (3, "B", dt.date(2024, 1, 3), 0.5), (4, "C", dt.date(2024, 1, 3), 2.0)],
        "event_id long, symbol string, ex_date date, price_factor double",
    )
    got = {(r.symbol, r.trade_date.day): (r.adj_close, r.factor) for r in split_adjusted(prices, events).collect()}
    assert got == {("A", 1): (5.0, 0.5), ("A", 2): (6.0, 0.5), ("A", 4): (6.0, 1.0), ("B", 2): (5.0, 1.0), ("B", 3): (5.1, 1.0)}


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up price lines: copies, a line sent twice in a row, a late correction,
# a line without arrival time, a header and a malformed line.
PRICE_ROWS = [
    ("AB.csv", 1, "Date,Adj Close", None),
    ("AB.csv", 2, "2024-01-02,10.0", _t(2, 20)),
    ("AB.csv", 2, "2024-01-02,10.0", _t(2, 20)),
    ("AB.csv", 3, "2024-01-02,10.0", _t(2, 21)),
    ("AB.csv", 4, "2024-01-03,11.0", _t(3, 20)),
    ("AB.csv", 5, "2024-01-02,9.5", _t(9, 8)),
    ("AB.csv", 6, "2024-01-04,N/A", _t(4, 20)),
    ("AB.csv.gz", 1, "2024-01-03,12.0", None),
    ("CD-WS.csv", 1, "2023-12-29,5", _t(1)),
    ("CD-WS.csv", 2, "2023-12-29,6", _t(1)),
]


def test_price_table_counts_lines_and_arrivals(spark, scratch):
    lines = spark.createDataFrame(PRICE_ROWS, LINE_SCHEMA)
    table_dir = f"{scratch}/prices"
    tables.load_price_table(spark, lines, table_dir, f"{scratch}/quarantine")
    got = {(r.symbol, str(r.trade_date)): tuple(r)[2:] for r in tables.read_price_table(spark, table_dir).collect()}
    assert got == {
        ("AB", "2024-01-02"): (10.0, 3, _t(9, 8)),
        ("AB", "2024-01-03"): (12.0, 2, _t(3, 20)),
        ("CD-WS", "2023-12-29"): (6.0, 2, _t(1)),
    }
    quarantined = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in quarantined] == [("AB.csv", 6, "bad_price")]


def _upsert(spark, scratch, batches):
    table_dir = f"{scratch}/upsert-{uuid.uuid4().hex}"
    for i, rows in enumerate(batches):
        tables.merge_price_batch(spark, spark.createDataFrame(rows, LINE_SCHEMA), table_dir, f"{table_dir}-q", str(i))
    return sorted(tuple(r) for r in tables.read_upserted_prices(spark, table_dir).collect())


def test_upsert_latest_arrival_wins_for_any_split(spark, scratch):
    expected = [
        ("AB", dt.date(2024, 1, 2), 9.5, _t(9, 8)),
        ("AB", dt.date(2024, 1, 3), 11.0, _t(3, 20)),
        ("CD-WS", dt.date(2023, 12, 29), 6.0, _t(1)),
    ]
    assert _upsert(spark, scratch, [PRICE_ROWS]) == expected
    assert _upsert(spark, scratch, [PRICE_ROWS[5:], PRICE_ROWS[:5]]) == expected
    assert _upsert(spark, scratch, [PRICE_ROWS[:3], PRICE_ROWS[3:7], PRICE_ROWS[3:7], PRICE_ROWS[7:]]) == expected


def test_upsert_null_arrival_only(spark, scratch):
    rows = [("EF.csv", 1, "2024-01-05,1.0", None), ("EF.csv", 2, "2024-01-05,3.0", None)]
    assert _upsert(spark, scratch, [rows[:1], rows[1:]]) == [("EF", dt.date(2024, 1, 5), 3.0, None)]


def test_repeating_a_stopped_merge_restores_its_months(spark, scratch):
    """A stop can leave the months of a batch out of the table.  Here a fresh
    table folder beside a full history stands for that state."""
    table_dir = f"{scratch}/stopped-{uuid.uuid4().hex}"
    batches = [spark.createDataFrame(rows, LINE_SCHEMA) for rows in (PRICE_ROWS[:5], PRICE_ROWS[5:])]
    for i, batch in enumerate(batches):
        tables.merge_price_batch(spark, batch, table_dir, f"{table_dir}-q", str(i))
    expected = sorted(tuple(r) for r in tables.read_upserted_prices(spark, table_dir).collect())
    again = f"{scratch}/again-{uuid.uuid4().hex}"
    shutil.copytree(tables.history_path(table_dir), tables.history_path(again))
    tables.merge_price_batch(spark, batches[1], again, f"{again}-q", "1")
    assert sorted(tuple(r) for r in tables.read_upserted_prices(spark, again).collect()) == expected


def test_price_table_as_of_an_earlier_time(spark, scratch):
    table_dir = f"{scratch}/as-of-{uuid.uuid4().hex}"
    for i, rows in enumerate([PRICE_ROWS[3:], PRICE_ROWS[:3]]):
        tables.merge_price_batch(spark, spark.createDataFrame(rows, LINE_SCHEMA), table_dir, f"{table_dir}-q", str(i))

    def at(time):
        return sorted(tuple(r) for r in tables.price_table_as_of(spark, table_dir, time).collect())

    # Before the correction of the 9th, and before the price of the 3rd came.
    assert at(_t(2, 20)) == [
        ("AB", dt.date(2024, 1, 2), 10.0, _t(2, 20)),
        ("AB", dt.date(2024, 1, 3), 12.0, None),
        ("CD-WS", dt.date(2023, 12, 29), 6.0, _t(1)),
    ]
    assert at("2030-01-01") == sorted(tuple(r) for r in tables.read_upserted_prices(spark, table_dir).collect())


TEXT_SCHEMA = "file_name string, line_no bigint, line string"
TEXT_ROWS = {
    "a.txt": [("a.txt", 1, "the cat"), ("a.txt", 2, ""), ("a.txt", 3, "The  cat\tsat")],
    "b.txt": [("b.txt", 1, "cat, dog"), ("b.txt", 1, "cat, dog")],
    "b (copy).txt": [("b (copy).txt", 1, "cat, dog")],
}


def test_word_count_merge_skips_files_already_counted(spark, scratch):
    table_dir = f"{scratch}/words"
    def df(*names):
        return spark.createDataFrame([r for n in names for r in TEXT_ROWS[n]], TEXT_SCHEMA)

    assert tables.read_word_counts(spark, table_dir).count() == 0
    tables.merge_word_counts(spark, df("a.txt", "a.txt"), table_dir)
    tables.merge_word_counts(spark, df("b.txt", "a.txt"), table_dir)
    tables.merge_word_counts(spark, df("b (copy).txt", "b.txt"), table_dir)
    got = dict(tuple(r) for r in tables.read_word_counts(spark, table_dir).collect())
    assert got == {"the": 1, "The": 1, "cat": 2, "sat": 1, "cat,": 2, "dog": 2}
