"""Command line: run one job over a folder of tables and print or save its result.

    python -m titlewave <job> <tables-folder> [--show N] [--save FOLDER]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from titlewave.plans.registry import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="titlewave", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"titlewave-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.tables)
    if args.save:
        df.write.mode("errorifexists").parquet(args.save)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
