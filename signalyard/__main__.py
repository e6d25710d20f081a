"""CLI entry point: ``python -m signalyard JOB ARCHIVE [--output FOLDER]``. Run without arguments to list the jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from signalyard.plans import (
    exports,
    incidents,
    inventory,
    live,
    loading,
    logs,
    metrics,
    reading,
    streams,
    topology,
)

Job = Callable[[SparkSession, str], DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: member
        for module in (
            logs,
            metrics,
            incidents,
            topology,
            inventory,
            reading,
            live,
            loading,
            exports,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_jobs()
    parser = argparse.ArgumentParser(
        prog="signalyard", description="Run a telemetry job over an archive."
    )
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="JOB", help="leave out to list the jobs"
    )
    parser.add_argument(
        "archive", nargs="?", help="the folder that holds the archive's Parquet tables"
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.archive is None:
        parser.error("name the archive to read")

    spark = (
        SparkSession.builder.appName(f"signalyard {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result_df = jobs[args.job](spark, args.archive)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()
