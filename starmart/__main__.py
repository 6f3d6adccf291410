"""Run one named job from the command line.

    python -m starmart monthly_trend /data/food --show 20
    python -m starmart refresh_warehouse /data/food --out /warehouse/refresh_counts

The job reads the Parquet tables in ``data_dir``; the result is shown or, with
``--out``, written as Parquet. ``spark.checkpoint.dir`` must be set for jobs
that assign keys (pass it with ``--conf``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmart.jobs import reports, staging, warehouse
from starmart.session import OUTPUT_DIR_CONF, apply_recommended_conf

JOB_MODULES = (reports, staging, warehouse)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="query name, such as monthly_trend or build_star")
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output-root", help="where jobs store the tables they build")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"starmart-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = apply_recommended_conf(builder.getOrCreate())
    if args.output_root:
        spark.conf.set(OUTPUT_DIR_CONF, args.output_root)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
