"""Run one job over a folder of tables and write its result: ``python -m eventide JOB TABLES_DIR OUT_DIR``.

``python -m eventide --list`` prints the job names; ``python -m eventide JOB TABLES_DIR --explain`` prints the
job's formatted physical plan (pushed filters, read schemas, exchanges) without writing anything.
"""

from __future__ import annotations

import argparse
import sys

from eventide.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run, explain or list jobs; returns the exit code."""
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="where to write the result (parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--local", action="store_true", help="run on a local session instead of the active one")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running the job")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        print("\n".join(catalog))
        return 0
    if not (args.job and args.tables_dir and (args.out_dir or args.explain)) or args.job not in catalog:
        parser.print_usage(sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from eventide.session import local_session

    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    result = catalog[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
        return 0
    result.write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
