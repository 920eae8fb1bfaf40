"""Evidence behind the report on small made-up prices."""

from voltext.operators.evidence import report_evidence
from voltext.operators.returns import month_endpoints
from voltext.sources.prices import read_prices, valid_price_lines


def test_lines_behind_the_prices(spark):
    rows = [
        ("A.csv", 5, "2020-01-02,10"),
        ("A.csv", 5, "2020-01-02,10"),  # a copy of the line
        ("A.csv", 3, "2020-01-02,9"),  # the larger price counts
        ("A.csv.old", 1, "2020-01-02,10.0"),
        ("A.csv", 7, "2020-01-30,1.1e1"),
        ("A.csv", 8, "2020-02-03,20"),  # a month with one day
        ("A.csv", 9, "2020-03-02,10"),
        ("A.csv.old", 2, "2020-03-31,8"),
        ("B.csv", 1, "2020-01-02,10"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    reported = spark.createDataFrame([("lowest", "A")], "section string, symbol string")
    found = report_evidence(month_endpoints(read_prices(lines)), reported, valid_price_lines(lines)).orderBy("year_month").collect()
    assert [tuple(row)[5:] for row in found] == [("A.csv", 5, "A.csv", 7), ("A.csv", 8, "A.csv", 8), ("A.csv", 9, "A.csv.old", 2)]
    # Returns 0.1, 0 and -0.2 with the mean -1/30.
    squares = [(r + 0.1 / 3) ** 2 for r in (0.1, 0, -0.2)]
    assert [row.share for row in found] == [round(square / sum(squares), 6) for square in squares]
