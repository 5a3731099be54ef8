"""The rollup transform on hand-made edge rows, and the shape of its plan."""

import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tripflow.operators import rollup
from tripflow.sources.datasets import ROLLUP_SCHEMA, YELLOW

# Made-up trips, each row testing one edge case: NULL drop-off, zero and
# negative fares, hour and month boundaries, a leap day, an unreadable
# pickup and a January trip filed under February.
EDGE_CSV = """src_year,src_month,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID,passenger_count,trip_distance,fare_amount,tip_amount
2024,1,2024-01-07 08:05:00,2024-01-07 08:20:00,10,20,1,2.0,10,2
2024,1,2024-01-07 08:59:59,2024-01-07 09:10:00,10,20,3,4.0,40,4
2024,1,2024-01-07 08:30:00,,10,20,,6.0,0,5
2024,1,2024-01-07 09:00:00,,10,20,,1.0,0,0
2024,1,2024-01-13 23:59:59,2024-01-14 00:10:00,,20,2,3.0,-10,1
2024,1,junk,2024-01-09 10:00:00,10,20,1,1.0,5,0
2024,2,2024-02-29 12:00:00,2024-02-29 12:30:00,11,21,1,5.0,20,5
2024,2,2024-01-31 23:50:00,2024-02-01 00:05:00,11,21,2,2.0,8,2
"""

EXPECTED = """year,month,day,hour,dow,PULocationID,DOLocationID,qty,avg_passenger_count,avg_trip_distance,avg_tip_perc
2024,1,7,8,1,10,20,2,2.0,4.0,0.15
2024,1,7,9,1,10,20,0,,1.0,
2024,1,13,23,7,,20,1,2.0,3.0,-0.1
,,,,,10,20,1,1.0,1.0,0.0
2024,2,29,12,5,11,21,1,1.0,5.0,0.25
2024,1,31,23,4,11,21,1,2.0,2.0,0.25
"""


def edge_trips(spark):
    text = spark.createDataFrame(pd.read_csv(io.StringIO(EDGE_CSV), dtype=str).astype(object).where(lambda d: d.notna(), None))
    return text.select(
        F.col("src_year").cast("int").alias("src_year"),
        F.col("src_month").cast("int").alias("src_month"),
        "tpep_pickup_datetime",
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        *[F.col(c).cast("double").alias(c) for c in ("passenger_count", "trip_distance", "fare_amount", "tip_amount")],
    )


def expected_frame():
    e = pd.read_csv(io.StringIO(EXPECTED))
    for c in ("year", "month", "day", "hour", "dow", "PULocationID", "DOLocationID"):
        e[c] = e[c].astype("Int64")
    return e


@pytest.mark.parametrize("ansi,zone", [("true", "UTC"), ("false", "UTC"), ("true", "America/New_York"), ("false", "America/New_York")])
def test_rollup_of_edge_rows(spark, ansi, zone):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rollup.hourly_routes(edge_trips(spark), YELLOW).toPandas()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, expected_frame(), rtol=1e-9, atol=1e-9)


def test_published_rollup_drops_strays(spark):
    got = rollup.published_rollup(edge_trips(spark), YELLOW).toPandas()
    e = expected_frame()
    keep = e[(e.year == 2024) & (e.month == 2) & (e.day == 29) | (e.month == 1) & (e.day.isin([7, 13]))]
    assert_same_rows(got, keep.reset_index(drop=True))


def test_stray_counts_of_edge_rows(spark):
    got = {(r.src_year, r.src_month): (r.rows, r.null_pickup, r.earlier, r.later, r.strays)
           for r in rollup.stray_counts(edge_trips(spark), YELLOW).collect()}
    assert got == {(2024, 1): (6, 1, 0, 0, 1), (2024, 2): (2, 0, 1, 0, 1)}


def test_rollup_output_types(spark):
    got = rollup.hourly_routes(edge_trips(spark), YELLOW)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in ROLLUP_SCHEMA]


def test_rollup_plan_prunes_columns_and_shuffles_once(spark, sf001):
    df = rollup.published_rollup(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), YELLOW)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("VendorID", "RatecodeID", "total_amount", "airport_fee"):
        assert unused not in read_schema
    optimized = df._jdf.queryExecution().sparkPlan().toString()
    assert optimized.count("HashAggregate") == 2
