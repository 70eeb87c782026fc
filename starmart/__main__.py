"""Command line: run one named job on a folder of raw tables.

    spark-submit --py-files starmart.zip -m starmart JOB SOURCE_DIR [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is
written as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
