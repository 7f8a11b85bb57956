"""Command line: run one job over a data folder.

    python -m repolens top_contributor /data/feeds              # print rows
    python -m repolens answer_request_batch /data/feeds --out /data/answers
    python -m repolens --list

Options set the Spark master, the checkpoint folder and the output format;
every other Spark setting comes from the usual spark-submit configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from repolens.jobs import batch, files, streams

MODULES = (batch, streams, files)


def available_jobs() -> dict:
    """Every job of the jobs modules: functions taking (spark, data_dir, ...)."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if takes_folder and all(p.default is not p.empty for p in params[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m repolens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, json, ...)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and stream state")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n", 1)[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job name (see --list) and a data folder")

    builder = SparkSession.builder.appName(f"repolens {args.job}").config(
        "spark.ui.enabled", "true" if args.ui else "false"
    )
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
