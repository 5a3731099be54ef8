"""Backfill ingest over a made-up listing whose files are local."""

import datetime as dt

from pyspark.sql import functions as F

from tripflow.plans import bookkeeping
from tripflow.plans.rollup_jobs import run_monthly_rollup
from tripflow.plans.workspace import fresh_dir
from tripflow.sources import lake
from tripflow.sources.ingest import ingest_filed_rows, ingest_month


def test_backfill_ingests_missing_months_once(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/green_trips.parquet")
    files = {}
    for y, m in [(2024, 1), (2024, 2), (2024, 3)]:
        path = str(tmp_path / f"green_{y}_{m}")
        trips.filter((F.col("src_year") == y) & (F.col("src_month") == m)).drop("src_year", "src_month").write.parquet(path)
        files[(y, m)] = path
    # A made-up listing: March is listed twice; the later publication is current.
    listing = [
        (1, "green", 2024, 1, "parquet", files[(2024, 1)], 10, dt.datetime(2024, 2, 20), dt.datetime(2024, 2, 21)),
        (2, "green", 2024, 2, "parquet", files[(2024, 2)], 10, dt.datetime(2024, 3, 20), dt.datetime(2024, 3, 21)),
        (3, "green", 2024, 3, "parquet", "/nonexistent/old", 10, dt.datetime(2024, 4, 10), dt.datetime(2024, 4, 11)),
        (4, "green", 2024, 3, "parquet", files[(2024, 3)], 12, dt.datetime(2024, 4, 20), dt.datetime(2024, 4, 21)),
        (5, "green", 2024, 4, "parquet", "/nonexistent/too-late", 10, dt.datetime(2024, 5, 20), dt.datetime(2024, 5, 21)),
    ]
    source_files = spark.createDataFrame(
        listing,
        "file_id long, dataset string, year int, month int, file_format string, url string, size_bytes long, "
        "published_at timestamp_ntz, listed_at timestamp_ntz",
    )
    root = fresh_dir(spark, "lake")
    ingest_month(trips.filter((F.col("src_year") == 2024) & (F.col("src_month") == 1)), root, "green", 2024, 1)
    done = bookkeeping.backfill_ingest_job(spark, source_files, root, "2024-05-01").collect()
    assert sorted((r.year, r.month, r.file_id) for r in done) == [(2024, 2, 2), (2024, 3, 4)]
    assert lake.list_months(spark, f"{root}/green") == [(2024, 1), (2024, 2), (2024, 3)]
    got = lake.read_months(spark, f"{root}/green", [(2024, 3)]).count()
    assert got == trips.filter((F.col("src_year") == 2024) & (F.col("src_month") == 3)).count()
    assert bookkeeping.backfill_ingest_job(spark, source_files, root, "2024-05-01").count() == 0


def test_refresh_reingests_and_rebuilds_changed_yellow_months(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    jan = trips.filter((F.col("src_year") == 2024) & (F.col("src_month") == 1)).drop("src_year", "src_month")
    old, new = str(tmp_path / "jan_old"), str(tmp_path / "jan_new")
    jan.limit(50).write.parquet(old)
    jan.write.parquet(new)
    root, out = fresh_dir(spark, "lake"), fresh_dir(spark, "rollup")
    ingest_month(spark.read.parquet(old), root, "yellow", 2024, 1)
    run_monthly_rollup(spark, root, out, [(2024, 1)])
    # Made-up listing and run log: January was republished after its ingest.
    source_files = spark.createDataFrame(
        [(1, "yellow", 2024, 1, "parquet", old, 1, dt.datetime(2024, 2, 15), dt.datetime(2024, 2, 16)),
         (2, "yellow", 2024, 1, "parquet", new, 2, dt.datetime(2024, 4, 2), dt.datetime(2024, 4, 3))],
        "file_id long, dataset string, year int, month int, file_format string, url string, size_bytes long, "
        "published_at timestamp_ntz, listed_at timestamp_ntz",
    )
    job_runs = spark.createDataFrame(
        [(10, "download_yellow", "yellow", dt.datetime(2024, 3, 1), 2024, 1, "success", 1,
          dt.datetime(2024, 3, 1, 0, 5), dt.datetime(2024, 3, 1, 0, 30))],
        "run_id long, job string, dataset string, logical_date timestamp_ntz, data_year int, data_month int, "
        "state string, try_number int, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    done = bookkeeping.refresh_changed_job(spark, source_files, job_runs, root, out).collect()
    assert [(r.dataset, r.year, r.month) for r in done] == [("yellow", 2024, 1)]
    assert lake.read_months(spark, f"{root}/yellow", [(2024, 1)]).count() == jan.count()
    published = lake.read_history(spark, out).agg(F.sum("qty")).first()[0]
    expected = jan.filter(F.col("tpep_pickup_datetime").isNotNull()
                          & (F.year("tpep_pickup_datetime") == 2024) & (F.month("tpep_pickup_datetime") == 1)
                          & F.col("tpep_dropoff_datetime").isNotNull()).count()
    assert published == expected


def test_rollup_of_months_without_a_successful_run(spark, sf001):
    root, out = fresh_dir(spark, "lake"), fresh_dir(spark, "rollup")
    ingest_filed_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), root, "yellow")
    # Made-up run log: October succeeded, November failed, December is still running.
    job_runs = spark.createDataFrame(
        [(1, "aggregate_yellow", "yellow", dt.datetime(2023, 12, 1), 2023, 10, "success", 1, dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 1, 1)),
         (2, "aggregate_yellow", "yellow", dt.datetime(2024, 1, 1), 2023, 11, "failed", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1)),
         (3, "aggregate_yellow", "yellow", dt.datetime(2024, 2, 1), 2023, 12, "running", 1, dt.datetime(2024, 2, 1), None)],
        "run_id long, job string, dataset string, logical_date timestamp_ntz, data_year int, data_month int, "
        "state string, try_number int, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    strays = bookkeeping.rollup_pending_runs(spark, job_runs, root, out).collect()
    assert sorted((r.src_year, r.src_month) for r in strays) == [(2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 3)]
    assert (2023, 10) not in lake.list_months(spark, out)
