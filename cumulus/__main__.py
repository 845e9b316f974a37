"""Run one job and store its result as Parquet.

    spark-submit --master yarn cumulus/__main__.py <job> <data_dir> <output_dir>
    python -m cumulus <job> <data_dir> <output_dir> [--master local[8]]

``<job>`` is a job name such as ``actors_history_scd_backfill`` or
``host_daily_metrics`` (``--list`` prints them); ``<data_dir>`` holds the raw
``<table>.parquet`` inputs. Jobs with a ``target`` (loads and snapshot backfills)
keep their tables in the output folder, and a later run replaces what an earlier
one loaded; for all other jobs the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from cumulus.plans import actors, devices, events, games, hosts, models, users, visitors

MODULES = [actors, games, events, devices, hosts, users, visitors, models]


def jobs() -> dict:
    """Every plan function taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame)
                    and all(p.default is not p.empty
                            for p in list(inspect.signature(fn).parameters.values())[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cumulus", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not (args.data_dir and args.output_dir):
        parser.error(f"unknown job {args.job!r} or missing folders; see --list")
    from cumulus.session import build_session
    spark = build_session(args.master) if args.master else build_session_from_submit()
    job = available[args.job]
    if "target" in inspect.signature(job).parameters:
        job(spark, args.data_dir, target=args.output_dir)
    else:
        job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)


def build_session_from_submit():
    from pyspark.sql import SparkSession

    from cumulus.session import apply_job_conf
    spark = SparkSession.builder.appName("cumulus").getOrCreate()
    apply_job_conf(spark)
    return spark


if __name__ == "__main__":
    main()
