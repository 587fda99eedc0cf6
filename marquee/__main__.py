"""Run one job from the command line.

    python -m marquee <job> <tables_dir> [--show N] [--out PATH]

``<job>`` is the name of a job function in ``marquee.plans`` or
``marquee.streaming.jobs`` (for example ``avg_rating_per_genre``); ``--show``
prints the first rows, ``--out`` writes the result as Parquet into a new
folder. ``python -m marquee --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import discovery_jobs, line_jobs, quality_jobs, ratings_jobs, search_jobs, split_jobs
from marquee.streaming import jobs as stream_jobs

MODULES = (ratings_jobs, discovery_jobs, quality_jobs, line_jobs, search_jobs, split_jobs, stream_jobs)


def jobs() -> dict:
    """Job functions by name: public functions of the job modules taking
    (spark, tables_dir) and no other required argument."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and not name.startswith("_") and required == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
