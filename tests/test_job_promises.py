"""What the file jobs promise beside their rows: every malformed line is kept,
and a partial stage is never taken for a result."""

import os

from voltext.operators.market import connected_groups, return_correlation_pairs
from voltext.plans import jobs
from voltext.sources.sinks import COMPLETE


def write_prices(folder, symbols):
    os.makedirs(folder)
    for number, symbol in enumerate(symbols, 1):
        lines = ["Date,Adj Close"]
        for month in range(1, 7):
            lines += [f"2020-{month:02}-03,{10 + number}", f"2020-{month:02}-25,{10 + number + month % 3 * number}"]
        # Made-up bad lines, one of them twice.
        lines += ["2020-13-01,5", "2020-13-01,5", "2020-01-05,n/a", "no comma - here"]
        with open(os.path.join(folder, f"{symbol}.csv"), "w") as file:
            file.write("\n".join(lines) + "\n")


def test_every_malformed_line_is_quarantined(spark, scratch):
    write_prices(f"{scratch}/prices", ["AA", "BB"])
    jobs.monthly_returns_job(spark, f"{scratch}/prices", f"{scratch}/returns")
    bad = spark.read.parquet(f"{scratch}/returns/{jobs.QUARANTINE_FOLDER}")
    assert bad.count() == 8
    assert bad.where("line = '2020-13-01,5'").count() == 4


def test_partial_stage_is_computed_anew(spark, scratch):
    write_prices(f"{scratch}/prices", ["AA", "BB", "CC"])
    whole = jobs.volatility_report(spark, f"{scratch}/prices", f"{scratch}/whole").collect()
    for stage in (jobs.MONTHLY_RETURNS_STAGE, jobs.VOLATILITY_STAGE):
        partial = f"{scratch}/after-{stage}-stages/{stage}"
        os.makedirs(partial)
        with open(f"{partial}/part-00000", "w") as file:
            file.write("AA-2020-01\t0.5\nAA-2020-02\t0.1\n" if stage == jobs.MONTHLY_RETURNS_STAGE else "AA\t0.1\n")
        report = jobs.volatility_report(spark, f"{scratch}/prices", f"{scratch}/after-{stage}", resume=True)
        assert report.collect() == whole
        assert os.path.exists(f"{partial}/{COMPLETE}")


def test_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(f"S{i:03}", f"S{i + 1:03}") for i in range(60)], "symbol_a string, symbol_b string")
    groups = connected_groups(links).collect()
    assert {(row.group_id, row.group_size) for row in groups} == {("S000", 61)} and len(groups) == 61


def test_small_variance_pair_is_found(spark):
    months = [(f"20{20 + i // 12}-{i % 12 + 1:02}", 0.1 + 1e-8 * (i % 5)) for i in range(24)]
    rows = [(symbol, month, value) for symbol in ("AA", "BB") for month, value in months]
    returns = spark.createDataFrame(rows, "symbol string, year_month string, monthly_return double")
    assert return_correlation_pairs(returns).count() == 1
