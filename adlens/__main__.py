"""Run one job from the command line.

    python -m adlens JOB DATA_DIR [--store FOLDER] [--day DAY] [--out PATH] [--show N]
    python -m adlens ingest_text_files TEXT_FOLDER --out PATH

DATA_DIR holds the input tables as ``<name>.parquet``.  The result is written
as Parquet to PATH when given, and its first N rows are printed with --show.
FOLDER keeps the profile store, the app-name lookup and the area cache from run
to run, and DAY is the day that a profile job writes.  ``ingest_text_files``
turns the raw log lines of a folder of text files into the typed log at PATH.
The session's ``spark.checkpoint.dir`` names the shared folder for
intermediate tables; on a local master a private one is made when it is unset.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adlens.plans.catalog import JOBS
from adlens.plans.ingest import ingest_text_files
from adlens.workspace import configure_for_scale


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m adlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, "ingest_text_files"]))
    parser.add_argument("data_dir")
    parser.add_argument("--store", dest="store_root", metavar="FOLDER")
    parser.add_argument("--day")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args()
    from_text = args.job == "ingest_text_files"
    if from_text and not args.out:
        parser.error("ingest_text_files needs --out")
    options = {name: value for name in ("store_root", "day") if (value := getattr(args, name))}
    accepted = inspect.signature(ingest_text_files if from_text else JOBS[args.job]).parameters
    if unknown := options.keys() - accepted.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"adlens-{args.job}").getOrCreate()
    configure_for_scale(spark)
    if from_text:
        result = ingest_text_files(spark, args.data_dir, args.out)
    else:
        result = JOBS[args.job](spark, args.data_dir, **options)
    if args.out and not from_text:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
