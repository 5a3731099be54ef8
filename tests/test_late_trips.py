"""The rollup that takes late trips: order of files, repeated files, untouched months, rows set aside."""

from glob import glob

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tripflow.plans import late_trips
from tripflow.plans.rollup_jobs import file_months
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.datasets import YELLOW_DECLARED
from tripflow.sources.lake import read_history


def _trips(spark, pickups):
    """Made-up trips of one file from zone 1 to zone 2, each with a fare of 10 and a tip of 1."""
    rows = [(at, 1.0) for at in pickups]
    made = spark.createDataFrame(rows, "at string, tip_amount double")
    pickup = F.col("at").cast("timestamp_ntz")
    return made.select(
        F.lit(2024).alias("src_year"), F.lit(1).alias("src_month"),
        pickup.alias("tpep_pickup_datetime"), pickup.alias("tpep_dropoff_datetime"),
        F.lit(1).alias("PULocationID"), F.lit(2).alias("DOLocationID"),
        F.lit(None).cast("double").alias("passenger_count"), F.lit(2.0).alias("trip_distance"),
        F.lit(10.0).alias("fare_amount"), "tip_amount",
    ).to(YELLOW_DECLARED)


@pytest.fixture
def roots(spark):
    return fresh_dir(spark, "sums"), fresh_dir(spark, "rollup")


def _published(spark, out):
    rows = read_history(spark, out).groupBy("year", "month").agg(F.sum("qty").alias("qty")).collect()
    return {(r.year, r.month): r.qty for r in rows}


def test_early_trips_wait_and_late_trips_are_added(spark, roots):
    sums, out = roots
    january = _trips(spark, ["2024-01-05 10:00:00", "2024-02-01 00:10:00", "2070-01-01 00:00:00", None])
    assert late_trips.add_file_month(january, sums, out, 2024, 1) == [(2024, 1)]
    assert _published(spark, out) == {(2024, 1): 1}
    february = _trips(spark, ["2024-02-01 00:20:00", "2024-01-05 10:30:00"])
    assert late_trips.add_file_month(february, sums, out, 2024, 2) == [(2024, 1), (2024, 2)]
    assert _published(spark, out) == {(2024, 1): 2, (2024, 2): 2}
    hour = read_history(spark, out).where("month = 1").first()
    assert (hour.qty, hour.avg_passenger_count, hour.avg_trip_distance, hour.avg_tip_perc) == (2, None, 2.0, 0.1)
    aside = {(r.filed, r.year, r.month, r.rows) for r in late_trips.set_aside(spark, sums).collect()}
    assert aside == {(202401, 2070, 1, 1), (202401, 0, 0, 1)}


def test_months_without_new_trips_stay_untouched(spark, roots):
    sums, out = roots
    late_trips.add_file_month(_trips(spark, ["2024-01-05 10:00:00"]), sums, out, 2024, 1)
    before = set(glob(f"{out.removeprefix('file:')}/year=2024/month=1/*"))
    assert before
    assert late_trips.add_file_month(_trips(spark, ["2024-02-03 10:00:00"]), sums, out, 2024, 2) == [(2024, 2)]
    assert set(glob(f"{out.removeprefix('file:')}/year=2024/month=1/*")) == before


def test_a_file_that_comes_again_replaces_itself(spark, roots):
    sums, out = roots
    late_trips.add_file_month(_trips(spark, ["2024-01-05 10:00:00"]), sums, out, 2024, 1)
    late_trips.add_file_month(_trips(spark, ["2024-01-06 10:00:00", "2024-02-03 10:00:00"]), sums, out, 2024, 2)
    assert _published(spark, out) == {(2024, 1): 2, (2024, 2): 1}
    # Republished without its late trip.
    assert late_trips.add_file_month(_trips(spark, ["2024-02-03 10:00:00"]), sums, out, 2024, 2) == [(2024, 1), (2024, 2)]
    assert _published(spark, out) == {(2024, 1): 1, (2024, 2): 1}


def test_a_file_of_strays_leaves_its_month_empty(spark, roots):
    sums, out = roots
    assert late_trips.add_file_month(_trips(spark, ["2024-03-01 00:00:00"]), sums, out, 2024, 2) == [(2024, 2)]
    assert _published(spark, out) == {}


def test_order_of_files_does_not_matter(spark, sf001, roots):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    sums, out = roots
    for year, month in sorted(file_months(trips), reverse=True):
        late_trips.add_file_month(trips.where(f"src_year = {year} AND src_month = {month}"), sums, out, year, month)
    assert_same_rows(read_history(spark, out).toPandas(), late_trips.rollup_with_late_trips(spark, sf001).toPandas())
