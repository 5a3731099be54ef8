"""Months whose files differ in types, overlap, or hold strays only; samples and times that stay put."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions.timeparse import parse_wallclock
from tripflow.operators import quality
from tripflow.plans.rollup_jobs import pending_months, run_monthly_rollup
from tripflow.plans.workspace import fresh_dir
from tripflow.sources import ingest, lake
from tripflow.sources.datasets import DATASETS, rollup_schema

TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips", "fhvhv": "fhvhv_trips"}


def _month(spark, folder, name, year, month):
    trips = spark.read.parquet(f"{folder}/{TABLES[name]}.parquet")
    return trips.where((F.col("src_year") == year) & (F.col("src_month") == month)).drop("src_year", "src_month")


@pytest.mark.parametrize("name", TABLES)
def test_months_of_other_types_roll_up_together(spark, sf001, name):
    spec, root, out = DATASETS[name], fresh_dir(spark, "lake"), fresh_dir(spark, "rollup")
    first, second = _month(spark, sf001, name, 2024, 1), _month(spark, sf001, name, 2024, 2)
    wide = second.withColumns({c: F.col(c).cast("bigint") for c in (spec.pickup_zone, spec.dropoff_zone)})
    wide = wide.withColumnRenamed(spec.pickup_zone, spec.pickup_zone.upper())
    ingest.ingest_month(first, root, name, 2024, 1)
    ingest.ingest_month(wide, root, name, 2024, 2)
    run_monthly_rollup(spark, root, out, [(2024, 1), (2024, 2)], spec)
    got = {r.month: r.trips for r in lake.read_history(spark, out, rollup_schema(spec)).groupBy("month").agg(F.sum("qty").alias("trips")).collect()}
    for month, rows in ((1, first), (2, second)):
        own = (F.year(spec.pickup) == 2024) & (F.month(spec.pickup) == month)
        assert got[month] == rows.where(own & F.col(spec.dropoff).isNotNull()).count()


def test_month_in_both_tables_keeps_all_rows(spark, sf001):
    root = fresh_dir(spark, "lake")
    typed = spark.read.parquet(f"{sf001}/yellow_trips.parquet").where("src_year = 2024 and src_month = 1")
    text = spark.read.parquet(f"{sf001}/yellow_text_trips.parquet").withColumns({"src_year": F.lit(2024), "src_month": F.lit(1)})
    ingest.ingest_filed_parts([(typed, "parquet"), (text, "csv")], root, "yellow")
    assert lake.read_months(spark, f"{root}/yellow", [(2024, 1)]).count() == typed.count() + text.count()


def test_republished_month_of_strays_only_clears_its_rollup(spark, sf001):
    root, out = fresh_dir(spark, "lake"), fresh_dir(spark, "rollup")
    month = _month(spark, sf001, "yellow", 2024, 1)
    ingest.ingest_month(month, root, "yellow", 2024, 1)
    run_monthly_rollup(spark, root, out, [(2024, 1)])
    assert lake.read_history(spark, out).count() > 0
    strays = month.withColumn("tpep_pickup_datetime", F.lit(dt.datetime(2001, 1, 1)).cast("timestamp_ntz"))
    ingest.ingest_month(strays, root, "yellow", 2024, 1)
    run_monthly_rollup(spark, root, out, [(2024, 1)])
    assert lake.read_history(spark, out).count() == 0
    assert pending_months(spark, root, out) == []


def test_sample_survives_a_rewrite_of_the_files(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    copy = fresh_dir(spark, "rewritten")
    trips.repartition(5).write.parquet(copy)
    one, other = quality.sample_rows(trips, 0.05, 3), quality.sample_rows(spark.read.parquet(copy), 0.05, 3)
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_time_text_with_a_line_break_is_no_time(spark):
    texts = ["2010-11-05 08:00:00", "2010-11-05 08:00:00\n", "2010-11-05 08:00:00\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_wallclock(F.col("t")).alias("p")).collect()
    assert [r.p is not None for r in rows] == [True, False, False]
