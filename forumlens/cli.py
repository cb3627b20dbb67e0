"""Command line: run dataset jobs over a folder of raw tables and store the results.

    python -m forumlens DATA_DIR OUT_DIR [--jobs NAME,...] [--list]

Each job's result is written as Parquet to ``OUT_DIR/NAME/run-<id>``; nothing
already in ``OUT_DIR`` is touched. Without ``--jobs`` the behaviour report
runs. Under ``spark-submit`` the session comes from the submit settings.
"""

import argparse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forumlens.plans import activity, cohorts, estimates, graphs, ingest, learning, report, scores, streams, text, threads
from forumlens.session import apply_recommended_settings

JOB_MODULES = (ingest, text, scores, threads, cohorts, activity, estimates, graphs, learning, streams, report)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every dataset job by name: the public functions of the plans modules
    that take a session and a data folder."""
    jobs = {}
    for module in JOB_MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                required = code.co_argcount - len(fn.__defaults__ or ()) if code else 0
                if code is not None and required == 2 and code.co_varnames[:2] == ("spark", "data_dir"):
                    jobs[name] = fn
    return jobs


def run(spark: SparkSession, data_dir: str, out_dir: str, names: list[str]) -> dict[str, str]:
    """Run the named jobs and store each result; returns where each went."""
    jobs = available_jobs()
    unknown = [n for n in names if n not in jobs]
    if unknown:
        raise SystemExit(f"unknown jobs: {', '.join(unknown)}")
    written = {}
    for name in names:
        target = f"{out_dir.rstrip('/')}/{name}/run-{uuid.uuid4().hex}"
        jobs[name](spark, data_dir).write.mode("errorifexists").parquet(target)
        written[name] = target
    return written


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forumlens", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("out_dir", nargs="?", help="folder for the results")
    parser.add_argument("--jobs", default="forum_behavior_report", help="comma-separated job names")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(available_jobs())))
        return
    if not args.data_dir or not args.out_dir:
        parser.error("data_dir and out_dir are required")
    spark = SparkSession.builder.appName("forumlens").getOrCreate()
    apply_recommended_settings(spark)
    for name, target in run(spark, args.data_dir, args.out_dir, args.jobs.split(",")).items():
        print(f"{name}\t{target}")
