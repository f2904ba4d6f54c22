"""Command line for the report job.

    python -m crashlens --extracts <folder> --output <folder> [--input-format parquet|csv] [--output-format csv]

Reads the six extracts stored as ``<extracts>/<table>.<input-format>``, or
where ``--table <table>=<path>`` (once for each such table) says,
writes result folders 1 to 10 under ``--output``, and prints the answers.
The Spark session comes from the environment (``spark-submit`` settings or
a local default), so the same command runs on a laptop or a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.plans.reports import run_reports
from crashlens.schemas import TABLE_NAMES
from crashlens.sources.tables import ONE_LINE_RECORDS, load_tables, table_path


def table_and_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_NAMES or not path:
        raise argparse.ArgumentTypeError(f"{text!r} is not TABLE=PATH with one of {', '.join(TABLE_NAMES)}")
    return name, path


def table_paths(args: argparse.Namespace) -> dict[str, str]:
    """Each table's own path, or else its place in the folder of extracts."""
    shared = {name: table_path(args.extracts, name, args.input_format) for name in TABLE_NAMES} if args.extracts else {}
    return shared | dict(args.table)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="crashlens", description="Run the ten crash analyses and store their results.")
    parser.add_argument("--extracts", help="folder holding <table>.<format> for the extracts without a path of their own")
    parser.add_argument("--table", action="append", default=[], type=table_and_path, metavar="TABLE=PATH", help="file or folder of one extract")
    parser.add_argument("--output", required=True, help="folder that receives result folders 1 to 10")
    parser.add_argument("--input-format", default="parquet", choices=["parquet", "csv", "orc", "json"])
    parser.add_argument("--one-line-records", action="store_true", help="CSV fields hold no line breaks, so files are split among tasks without a first pass over them")
    parser.add_argument("--output-format", default="csv", choices=["csv", "parquet", "orc", "json"])
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("crashlens-reports").getOrCreate()
    options = ONE_LINE_RECORDS if args.input_format == "csv" and args.one_line_records else None
    tables = load_tables(spark, table_paths(args), args.input_format, options)
    answers = run_reports(spark, tables, args.output, args.output_format)
    for row in answers.orderBy("analysis", "position").collect():
        print(f"{row.analysis}.{row.position}\t{row.answer}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
