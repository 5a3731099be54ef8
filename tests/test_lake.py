"""Lake writes and reads: partition replacement, absent months, type drift, CSV."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.test_rollup import edge_trips
from tripflow.plans.workspace import fresh_dir
from tripflow.sources import ingest, lake
from tripflow.sources.conform import conform_text_yellow
from tripflow.sources.datasets import YELLOW_DECLARED


def _month(spark, sf, y, m):
    t = spark.read.parquet(f"{sf}/yellow_trips.parquet")
    return t.filter((F.col("src_year") == y) & (F.col("src_month") == m)).drop("src_year", "src_month")


def test_ingest_rerun_replaces_only_its_month(spark, sf001):
    root = fresh_dir(spark, "lake")
    ingest.ingest_month(_month(spark, sf001, 2024, 1), root, "yellow", 2024, 1)
    ingest.ingest_month(_month(spark, sf001, 2024, 2), root, "yellow", 2024, 2)
    ingest.ingest_month(_month(spark, sf001, 2024, 2).limit(5), root, "green", 2024, 2)
    before_feb = lake.read_months(spark, f"{root}/yellow", [(2024, 2)]).count()
    changed = _month(spark, sf001, 2024, 1).limit(7)
    ingest.ingest_month(changed, root, "yellow", 2024, 1)
    assert lake.read_months(spark, f"{root}/yellow", [(2024, 1)]).count() == 7
    assert lake.read_months(spark, f"{root}/yellow", [(2024, 2)]).count() == before_feb
    assert lake.read_months(spark, f"{root}/green", [(2024, 2)]).count() == 5
    assert os.path.isdir(f"{root}/yellow/year=2024/month=1")


def test_empty_source_month_fails_and_keeps_partition(spark, sf001):
    root = fresh_dir(spark, "lake")
    ingest.ingest_month(_month(spark, sf001, 2024, 1), root, "yellow", 2024, 1)
    n = lake.read_months(spark, f"{root}/yellow", [(2024, 1)]).count()
    with pytest.raises(FileNotFoundError):
        ingest.ingest_month(_month(spark, sf001, 1999, 1), root, "yellow", 2024, 1)
    assert lake.read_months(spark, f"{root}/yellow", [(2024, 1)]).count() == n


def test_read_months_fails_on_absent_month_and_reads_only_requested(spark, sf001):
    root = fresh_dir(spark, "lake")
    ingest.ingest_filed_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), root, "yellow")
    with pytest.raises(FileNotFoundError):
        lake.read_months(spark, f"{root}/yellow", [(2024, 1), (2022, 7)])
    df = lake.read_months(spark, f"{root}/yellow", [(2024, 1)])
    files = {r.f for r in df.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all("year=2024/month=1/" in f for f in files)
    assert {(r.src_year, r.src_month) for r in df.select("src_year", "src_month").distinct().collect()} == {(2024, 1)}


def test_month_listing_compares_integers(spark, sf001):
    root = fresh_dir(spark, "lake")
    ingest.ingest_month(_month(spark, sf001, 2023, 10), root, "yellow", 2023, 10)
    assert lake.list_months(spark, f"{root}/yellow") == [(2023, 10)]
    assert (2023, 1) not in lake.list_months(spark, f"{root}/yellow")
    with pytest.raises(FileNotFoundError):
        lake.read_months(spark, f"{root}/yellow", [(2023, 1)])


def test_type_drift_is_settled_per_month(spark, tmp_path):
    # Two made-up monthly files: passenger_count is bigint in one, double in the other.
    a, b = str(tmp_path / "a.parquet"), str(tmp_path / "b.parquet")
    spark.createDataFrame([(dt.datetime(2024, 1, 5, 10), 1, 2.0)], "tpep_pickup_datetime timestamp_ntz, passenger_count bigint, trip_distance double").write.parquet(a)
    spark.createDataFrame([(dt.datetime(2024, 2, 5, 10), 1.5, 3.0)], "tpep_pickup_datetime timestamp_ntz, passenger_count double, trip_distance double").write.parquet(b)
    root = fresh_dir(spark, "lake")
    written = ingest.ingest_listed_files(
        spark,
        [{"year": 2024, "month": 1, "url": a, "file_format": "parquet"},
         {"year": 2024, "month": 2, "url": b, "file_format": "parquet"}],
        root, "yellow",
    )
    assert written == [(2024, 1), (2024, 2)]
    rows = lake.read_months(spark, f"{root}/yellow", written).orderBy("src_month").collect()
    assert [r.passenger_count for r in rows] == [1.0, 1.5]


def test_csv_month_round_trip(spark, tmp_path):
    # A made-up text-era file with padded, broken and empty values.
    path = str(tmp_path / "y.csv")
    with open(path, "w") as fh:
        fh.write("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
                 "PULocationID,DOLocationID,payment_type,fare_amount,tip_amount,total_amount\n")
        fh.write('CMT,2010-11-05 08:00:00,2010-11-05 08:10:00, 2 ,1.5,10,20,CASH,10,,11\n')
        fh.write('VTS,2010-11-05T08:00:00,junk,N/A,"1,5", 7 ,x,"",5.5,1,""\n')
    root = fresh_dir(spark, "lake")
    ingest.ingest_file(spark, path, "csv", root, "yellow", 2010, 11)
    rows = lake.read_months(spark, f"{root}/yellow", [(2010, 11)]).orderBy("VendorID").collect()
    assert rows[0].tpep_pickup_datetime == dt.datetime(2010, 11, 5, 8) and rows[0].passenger_count == 2.0
    assert rows[0].tip_amount is None and rows[0].total_amount == "11"
    assert rows[1].tpep_pickup_datetime is None and rows[1].tpep_dropoff_datetime is None
    assert rows[1].passenger_count is None and rows[1].trip_distance is None
    assert rows[1].PULocationID == 7 and rows[1].DOLocationID is None
    assert rows[1].payment_type == "" and rows[1].total_amount == ""


def test_conform_keeps_every_row(spark):
    text = edge_trips(spark).select(*[F.col(c).cast("string").alias(c) for c in edge_trips(spark).columns])
    typed = conform_text_yellow(text)
    assert typed.count() == 8
    assert dict((f.name, f.dataType) for f in typed.schema)["tpep_pickup_datetime"] == YELLOW_DECLARED["tpep_pickup_datetime"].dataType


def test_listed_files_of_both_eras_in_one_backfill(spark, tmp_path):
    # Made-up files: a text-era CSV month and a Parquet month with a string-typed extra column.
    csv = str(tmp_path / "yellow_tripdata_2010-11.csv")
    with open(csv, "w") as fh:
        fh.write("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
                 "PULocationID,DOLocationID,payment_type,fare_amount,tip_amount,total_amount\n")
        fh.write("CMT,2010-11-05 08:00:00,2010-11-05 08:10:00,2,1.5,10,20,CASH,10,1,11\n")
    pq = str(tmp_path / "yellow_tripdata_2011-01.parquet")
    spark.createDataFrame(
        [(2, dt.datetime(2011, 1, 5, 9), dt.datetime(2011, 1, 5, 9, 20), 1.0, 2.0, 11, 21, 12.0, 2.0, "x")],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, fare_amount double, "
        "tip_amount double, note string",
    ).write.parquet(pq)
    root = fresh_dir(spark, "lake")
    months = ingest.ingest_listed_files(
        spark,
        [{"year": 2010, "month": 11, "url": csv, "file_format": "csv"},
         {"year": 2011, "month": 1, "url": pq, "file_format": "parquet"}],
        root, "yellow",
    )
    assert months == [(2010, 11), (2011, 1)]
    rows = lake.read_months(spark, f"{root}/yellow", months, schema=YELLOW_DECLARED).orderBy("src_year").collect()
    assert [r.PULocationID for r in rows] == [10, 11]
    assert [r.tpep_pickup_datetime for r in rows] == [dt.datetime(2010, 11, 5, 8), dt.datetime(2011, 1, 5, 9)]
