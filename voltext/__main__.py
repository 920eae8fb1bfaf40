"""Command-line runner for the jobs and reports.

    python -m voltext volatility-report PRICE_DIR OUTPUT_DIR [--resume]
    python -m voltext word-count TEXT_DIR OUTPUT_DIR
    python -m voltext report NAME TABLES_DIR OUTPUT_DIR

(or ``spark-submit voltext/__main__.py ...`` on a cluster).
``report`` runs one of the named reports of :mod:`voltext.plans.reports`
over a folder of Parquet line tables and writes its rows as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from voltext.plans import jobs, reports
from voltext.session import build_session


def _report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_") and name not in ("table", "price_lines", "text_lines")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="voltext")
    sub = parser.add_subparsers(dest="command", required=True)
    report_job = sub.add_parser("volatility-report", help="price files in, least/most volatile report out")
    report_job.add_argument("input_dir")
    report_job.add_argument("output_dir")
    report_job.add_argument("--stage-dir")
    report_job.add_argument("--k", type=int, default=10)
    report_job.add_argument("--resume", action="store_true", help="reuse published stages of a stopped run")
    words = sub.add_parser("word-count", help="text files in, word<TAB>count part files out")
    words.add_argument("input_dir")
    words.add_argument("output_dir")
    named = sub.add_parser("report", help="one named report over a folder of line tables")
    named.add_argument("name", choices=_report_names())
    named.add_argument("tables_dir")
    named.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = build_session("voltext")
    if args.command == "volatility-report":
        jobs.volatility_report(spark, args.input_dir, args.output_dir, stage_dir=args.stage_dir, k=args.k, resume=args.resume)
    elif args.command == "word-count":
        jobs.word_count_job(spark, args.input_dir, args.output_dir)
    else:
        getattr(reports, args.name)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
