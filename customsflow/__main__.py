"""Command line: run one job over a folder of tables and write or show its result.

    python -m customsflow JOB TABLES_DIR [--output PATH] [--format parquet|csv] [--show N]
"""

from __future__ import annotations

import argparse
import sys

from customsflow.jobs import JOBS
from customsflow.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="customsflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"customsflow-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    df = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        writer = df.write  # stops if the folder exists
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
