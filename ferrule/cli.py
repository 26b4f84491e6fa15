"""Command-line entry point for the whole jobs.

    python -m ferrule.cli headlines <news_lines> <out> [--probe-headlines P] [--probe-words W]
    python -m ferrule.cli pages <page_lines> <out> [--model logistic|svm|all]
    python -m ferrule.cli demand <hour.csv or rental_hours.parquet> <out> [--probe-records P]

Inputs may be Parquet tables or raw text / CSV files.  Tables are written
below ``<out>``; intermediate tables go below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from ferrule.plans import evergreen, headlines, rental


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(prog="ferrule")
    sub = parser.add_subparsers(dest="job", required=True)
    h = sub.add_parser("headlines")
    h.add_argument("input")
    h.add_argument("output")
    h.add_argument("--probe-headlines")
    h.add_argument("--probe-words")
    p = sub.add_parser("pages")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--model", choices=("logistic", "svm", "all"), default="all")
    d = sub.add_parser("demand")
    d.add_argument("input")
    d.add_argument("output")
    d.add_argument("--probe-records")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ferrule-{args.job}").getOrCreate()
    if args.job == "headlines":
        paths = headlines.run_headline_job(spark, args.input, args.output, args.probe_headlines, args.probe_words)
    elif args.job == "pages":
        if args.model == "all":
            paths = evergreen.run_evergreen_job(spark, args.input, args.output)
        else:
            paths = evergreen.run_linear_page_job(spark, args.input, args.output,
                                                  "hinge" if args.model == "svm" else "logistic")
    else:
        paths = rental.run_demand_job(spark, args.input, args.output, args.probe_records)
    print(json.dumps(paths, indent=2))
    return paths


if __name__ == "__main__":
    main()
