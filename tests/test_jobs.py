"""The monthly rollup job and its backfill: safe overwrite, idempotence, order."""

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tests.test_rollup import edge_trips
from tripflow.plans import rollup_jobs
from tripflow.plans.workspace import fresh_dir
from tripflow.sources import ingest, lake


def _edge_lake(spark):
    root = fresh_dir(spark, "lake")
    trips = edge_trips(spark)
    ingest.ingest_filed_rows(trips.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime")), root, "yellow", "csv")
    return root


def _table(spark, root):
    return lake.read_history(spark, root).toPandas()


def test_publishing_february_keeps_january(spark):
    src = _edge_lake(spark)
    out = fresh_dir(spark, "rollup")
    rollup_jobs.run_monthly_rollup(spark, src, out, [(2024, 1)])
    january = _table(spark, out)
    assert len(january) == 3
    strays = rollup_jobs.run_monthly_rollup(spark, src, out, [(2024, 2)]).collect()
    assert [(r.src_year, r.src_month, r.rows, r.earlier, r.strays) for r in strays] == [(2024, 2, 2, 1, 0 + 1)]
    both = _table(spark, out)
    assert len(both) == 4
    assert_same_rows(both[both.month == 1].reset_index(drop=True), january)


def test_reruns_and_order_give_the_same_table(spark, sf001):
    src = fresh_dir(spark, "lake")
    ingest.ingest_filed_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), src, "yellow")
    months = lake.list_months(spark, f"{src}/yellow")
    forward, backward = fresh_dir(spark, "rollup"), fresh_dir(spark, "rollup")
    for m in months:
        rollup_jobs.run_monthly_rollup(spark, src, forward, [m])
    for m in reversed(months):
        rollup_jobs.run_monthly_rollup(spark, src, backward, [m])
    rollup_jobs.run_monthly_rollup(spark, src, backward, months)
    once = fresh_dir(spark, "rollup")
    rollup_jobs.backfill_rollup(spark, src, once)
    a = _table(spark, forward)
    assert_same_rows(_table(spark, backward), a)
    assert_same_rows(_table(spark, once), a)


def test_backfill_completes_only_missing_months(spark, sf001):
    src = fresh_dir(spark, "lake")
    ingest.ingest_filed_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), src, "yellow")
    out = fresh_dir(spark, "rollup")
    rollup_jobs.run_monthly_rollup(spark, src, out, [(2023, 10)])
    assert rollup_jobs.pending_months(spark, src, out) == [(2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 3)]
    rollup_jobs.backfill_rollup(spark, src, out)
    assert rollup_jobs.pending_months(spark, src, out) == []
    assert rollup_jobs.backfill_rollup(spark, src, out) is None


def test_job_requires_roots_and_months(spark):
    with pytest.raises(ValueError):
        rollup_jobs.run_monthly_rollup(spark, "", "x", [(2024, 1)])
    with pytest.raises(ValueError):
        rollup_jobs.run_monthly_rollup(spark, "x", "y", [])
    with pytest.raises(ValueError):
        rollup_jobs.run_monthly_rollup(spark, "x", "y", [(2024, 13)])


def test_job_reads_only_requested_months(spark, sf001):
    src = fresh_dir(spark, "lake")
    ingest.ingest_filed_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), src, "yellow")
    out = fresh_dir(spark, "rollup")
    rollup_jobs.run_monthly_rollup(spark, src, out, [(2024, 3)])
    assert lake.list_months(spark, out) == [(2024, 3)]


def test_csv_months_roll_up_like_parquet(spark, tmp_path):
    import io

    import pandas as pd

    from tests.test_rollup import EDGE_CSV, expected_frame
    from tripflow.sources.ingest import ingest_file

    edge = pd.read_csv(io.StringIO(EDGE_CSV), dtype=str)
    root = fresh_dir(spark, "lake")
    for (y, m), rows in edge.groupby(["src_year", "src_month"]):
        path = tmp_path / f"yellow_tripdata_{y}-{int(m):02d}.csv"
        rows.drop(columns=["src_year", "src_month"]).to_csv(path, index=False)
        ingest_file(spark, str(path), "csv", root, "yellow", int(y), int(m))
    out = fresh_dir(spark, "rollup")
    rollup_jobs.backfill_rollup(spark, root, out)
    e = expected_frame()
    published = e[((e.year == 2024) & (e.month == 2) & (e.day == 29)) | ((e.month == 1) & e.day.isin([7, 13]))]
    assert_same_rows(_table(spark, out), published.reset_index(drop=True))


def test_monthly_job_for_high_volume_trips(spark, sf001):
    from tripflow.operators import rollup as rollup_ops
    from tripflow.sources.datasets import FHVHV, rollup_schema

    src = fresh_dir(spark, "lake")
    trips = spark.read.parquet(f"{sf001}/fhvhv_trips.parquet")
    ingest.ingest_filed_rows(trips, src, "fhvhv")
    out = fresh_dir(spark, "rollup")
    rollup_jobs.backfill_rollup(spark, src, out, spec=FHVHV)
    got = lake.read_history(spark, out, rollup_schema(FHVHV))
    assert got.columns == [f.name for f in rollup_schema(FHVHV)]
    assert "avg_trip_miles" in got.columns and "avg_passenger_count" not in got.columns
    assert_same_rows(got.toPandas(), rollup_ops.published_rollup(trips, FHVHV).toPandas())


def test_reports_over_the_written_table_equal_the_derived_ones(spark, sf001):
    from tripflow.plans import rollup_reports

    src = fresh_dir(spark, "lake")
    ingest.ingest_filed_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), src, "yellow")
    out = fresh_dir(spark, "rollup")
    rollup_jobs.backfill_rollup(spark, src, out)
    from_table = rollup_reports.reports_from_table(spark, out)
    for name, df in from_table.items():
        derived = getattr(rollup_reports, name)(spark, sf001)
        assert_same_rows(df.toPandas(), derived.toPandas())
