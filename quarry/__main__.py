"""Run a job over a folder of source tables and store (or show) its result.

    spark-submit --py-files quarry.zip quarry/__main__.py order_statistics --tables /data/tables --out /data/out
    python -m quarry --list

Every job listed reads ``<tables>/<name>.parquet`` source tables. The result is written in
``--format`` (Parquet by default) to ``--out``, or shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quarry.plans import attendance, census, meetings, purchases, replication, restaurants, shipments, states
from quarry.plans import libraries


def available_jobs() -> dict:
    """Every ``*_query(spark, tables_dir)`` function of the plan modules, by job name."""
    jobs = {}
    for module in (attendance, census, libraries, meetings, purchases, replication, restaurants, shipments, states):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_query") and fn.__module__ == module.__name__:
                jobs[name[: -len("_query")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder of <name>.parquet source tables")
    parser.add_argument("--out", help="where to write the result; shown when omitted")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out (default errorifexists)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing --tables")
    spark = (SparkSession.builder.appName(f"quarry-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).mode(args.mode).save(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
