"""The command-line runner writes the same rows as the report it names."""

from __future__ import annotations

from tests.helpers import assert_same_rows
from voltext.__main__ import main
from voltext.plans import reports


def test_report_command_writes_report_rows(spark, sf001, scratch):
    out = f"{scratch}/top_words"
    main(["report", "top_words", sf001, out])
    written = [tuple(r) for r in spark.read.parquet(out).select("rank", "word", "n").collect()]
    assert_same_rows(written, [tuple(r) for r in reports.top_words(spark, sf001).collect()])
