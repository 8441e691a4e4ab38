"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files earshot.zip earshot/__main__.py screen_claims /data/archive /data/confirmed

or, with the package on the path, ``python -m earshot <job> <folder> <output>``.
The list of jobs is printed by ``python -m earshot --list``.

    python -m earshot live screening.properties /shared/screening --every "10 seconds"

starts the standing job, which screens the feed until it is stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from earshot.plans import audits, claims, corrections, publish, trials
from earshot.plans import jobs as batch_jobs
from earshot.streaming import jobs as stream_jobs
from earshot.streaming import replay
from earshot.streaming.standing import StreamSettings, screen_feed_stream


def registry() -> dict:
    """Every job taking (spark, folder), by name, from the batch and streaming modules."""
    out = {}
    for module in (batch_jobs, audits, claims, corrections, publish, trials, stream_jobs, replay):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    out[name] = fn
    return out


def run_live(properties: str, out: str, every: str | None = None) -> None:
    """Start the standing job and wait; it resumes from the checkpoints under its output folder."""
    spark = SparkSession.builder.appName("earshot-live").getOrCreate()
    settings = StreamSettings.from_properties(properties, spark)
    if not settings.kafka_servers:
        raise ValueError("a live run needs KAFKA_BOOTSTRAP_SERVERS")
    screen_feed_stream(spark, settings, out, f"{out}/checkpoints", available_now=False, trigger_interval=every)
    spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write its result."""
    jobs = registry()
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="archive folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    parser.add_argument("--every", help="time between micro-batches of a live run")
    args = parser.parse_args(argv)
    if args.job == "live" and args.folder and args.output:
        run_live(args.folder, args.output, args.every)
        return 0
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error("need a known job, an input folder and an output path")
    spark = SparkSession.builder.appName(f"earshot-{args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
