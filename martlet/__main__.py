"""Run one job from the command line, for spark-submit or a scheduler.

    python -m martlet customer_segments /data/raw --start "2024-01-01 00:00:00" \\
        --end "2024-12-31 23:59:59.999999" --output /data/out/segments
    spark-submit --py-files martlet.zip martlet/__main__.py nightly_model_run \\
        s3://bucket/raw --run-day 2024-06-30

The job reads its source tables from the folder, maintains its stored marts under
``spark.martlet.store.dir`` (else under ``spark.checkpoint.dir``), and writes the
rows it returns to ``--output`` as Parquet, or prints how many there are.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from martlet.plans import jobs


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name != "sql_parameters")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlet", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("source_folder")
    parser.add_argument("--output", help="write the job's rows here as Parquet")
    parser.add_argument("--start", help="interval start, e.g. '2024-01-01 00:00:00'")
    parser.add_argument("--end", help="interval end, e.g. '2024-12-31 23:59:59.999999'")
    parser.add_argument("--run-day", type=dt.date.fromisoformat)
    parser.add_argument("--first-day", type=dt.date.fromisoformat)
    parser.add_argument("--last-day", type=dt.date.fromisoformat)
    parser.add_argument("--every", type=int, metavar="SECONDS",
                        help="for stream jobs: keep running, one micro-batch per interval")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    given = {"start": args.start, "end": args.end, "run_day": args.run_day,
             "split_day": args.run_day, "first_day": args.first_day, "last_day": args.last_day,
             "every": args.every}
    params = {k: v for k, v in given.items() if v is not None and k in accepted}

    spark = SparkSession.builder.appName(f"martlet {args.job}").getOrCreate()
    result = job(spark, args.source_folder, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.job == "nightly_model_run" and result.where("result_rows is null").count():
        raise SystemExit("a mart failed; see the log")


if __name__ == "__main__":
    main()
