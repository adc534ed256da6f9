"""Command line: run the full refresh, or one job over a folder of raw tables.

    python -m estatelake refresh LANDING_PATH [--as-of YYYY-MM-DD] [--skip-rows N]
    python -m estatelake job NAME SOURCE_DIR [--output PATH]

``refresh`` stores every layer below the session's warehouse directory and
prints the tables written.  ``job`` runs one job from ``estatelake.jobs`` on
``SOURCE_DIR/<table>.parquet`` and prints its rows, or writes them as Parquet
to ``--output``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from estatelake.jobs import gold, models, refresh, reports, silver, snapshots
from estatelake.sources.tables import session_lakehouse

JOB_MODULES = (silver, gold, reports, snapshots, models)


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"] and len(params) == 2:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="estatelake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="landing files to every bronze, silver and gold table")
    run.add_argument("landing_path")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    run.add_argument("--skip-rows", type=int, default=refresh.RefreshSettings().skip_rows)
    one = sub.add_parser("job", help="run one job over a folder of raw tables")
    one.add_argument("name", choices=sorted(available_jobs()))
    one.add_argument("source_dir")
    one.add_argument("--output", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"estatelake-{args.command}").getOrCreate()
    if args.command == "refresh":
        settings = refresh.RefreshSettings(as_of=args.as_of, skip_rows=args.skip_rows)
        refresh.full_refresh(spark, args.landing_path, session_lakehouse(spark), settings).show(truncate=False)
    else:
        df = available_jobs()[args.name](spark, args.source_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
