"""Command-line front end for the production jobs (run with spark-submit).

Package the library once (``zip -r tripflow.zip tripflow``), then for example::

    spark-submit --py-files tripflow.zip tripflow/cli.py rollup \
        --lake-root s3://lake --out-root s3://rollup --months 2024-01 2024-02
    spark-submit --py-files tripflow.zip tripflow/cli.py backfill --lake-root s3://lake --out-root s3://rollup
    spark-submit --py-files tripflow.zip tripflow/cli.py train \
        --rollup-root s3://rollup --model-root s3://models --run-date 2024-05-01
    spark-submit --py-files tripflow.zip tripflow/cli.py ingest \
        --dataset yellow --file s3://src/y.csv --format csv --month 2010-11 --lake-root s3://lake
    spark-submit --py-files tripflow.zip tripflow/cli.py backfill-ingest \
        --listing s3://src/files.parquet --lake-root s3://lake --run-date 2024-05-01

``--file`` may hold {dataset}, {year} and {month}, which the command fills in.  A listing
is a Parquet table with one row per published file (dataset, year, month, file_id,
file_format, url, published_at).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


# The datasets whose trips have a route to roll up, and all datasets.
ROUTE_DATASET_NAMES = ["yellow", "green", "fhvhv"]
DATASET_NAMES = ["yellow", "green", "fhv", "fhvhv"]


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripflow")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("rollup", help="publish the hourly route rollup of the given file months")
    r.add_argument("--lake-root", required=True)
    r.add_argument("--out-root", required=True)
    r.add_argument("--dataset", default="yellow", choices=ROUTE_DATASET_NAMES)
    r.add_argument("--months", required=True, nargs="+", type=_month, help="YYYY-MM ...")

    b = sub.add_parser("backfill", help="roll up every lake month not yet published")
    b.add_argument("--lake-root", required=True)
    b.add_argument("--out-root", required=True)
    b.add_argument("--dataset", default="yellow", choices=ROUTE_DATASET_NAMES)

    g = sub.add_parser("backfill-ingest", help="store every listed month that the lake lacks")
    g.add_argument("--listing", required=True)
    g.add_argument("--lake-root", required=True)
    g.add_argument("--run-date", required=True, help="YYYY-MM-DD; the last data month is two months earlier")

    f = sub.add_parser("refresh", help="store months published again since their ingest, and roll up yellow's")
    f.add_argument("--listing", required=True)
    f.add_argument("--job-runs", required=True, help="Parquet table of the scheduler's runs")
    f.add_argument("--lake-root", required=True)
    f.add_argument("--out-root", required=True)

    t = sub.add_parser("train", help="train, evaluate and save the demand model")
    t.add_argument("--rollup-root", required=True)
    t.add_argument("--model-root", required=True)
    t.add_argument("--run-date", required=True, help="YYYY-MM-DD")
    t.add_argument("--overwrite", action="store_true")
    t.add_argument("--seed", type=int, default=7)

    i = sub.add_parser("ingest", help="store one monthly file in the lake")
    i.add_argument("--dataset", required=True, choices=DATASET_NAMES)
    i.add_argument("--file", required=True)
    i.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    i.add_argument("--month", required=True, type=_month, help="YYYY-MM")
    i.add_argument("--lake-root", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripflow-{args.command}").getOrCreate()
    if args.command == "rollup":
        from tripflow.plans.rollup_jobs import run_monthly_rollup
        from tripflow.sources.datasets import DATASETS

        run_monthly_rollup(spark, args.lake_root, args.out_root, args.months, DATASETS[args.dataset]).show(truncate=False)
    elif args.command == "backfill":
        from tripflow.plans.rollup_jobs import backfill_rollup
        from tripflow.sources.datasets import DATASETS

        strays = backfill_rollup(spark, args.lake_root, args.out_root, spec=DATASETS[args.dataset])
        if strays is None:
            print("nothing pending")
        else:
            strays.show(truncate=False)
    elif args.command == "backfill-ingest":
        from tripflow.plans.bookkeeping import backfill_ingest_job

        backfill_ingest_job(spark, spark.read.parquet(args.listing), args.lake_root, args.run_date).show(1000, truncate=False)
    elif args.command == "refresh":
        from tripflow.plans.bookkeeping import refresh_changed_job

        listing, runs = spark.read.parquet(args.listing), spark.read.parquet(args.job_runs)
        refresh_changed_job(spark, listing, runs, args.lake_root, args.out_root).show(1000, truncate=False)
    elif args.command == "train":
        from tripflow.plans.model_jobs import train_demand_model

        train_demand_model(spark, args.rollup_root, args.model_root, args.run_date, args.overwrite, args.seed).show(
            truncate=False
        )
    elif args.command == "ingest":
        from tripflow.sources.ingest import ingest_file, source_address

        year, month = args.month
        path = source_address(args.file, args.dataset, year, month)
        print(ingest_file(spark, path, args.format, args.lake_root, args.dataset, year, month))
    return 0


if __name__ == "__main__":
    sys.exit(main())
