"""The week-ahead forecast: its accuracy, its rows, and that it never looks ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, duck
from tripflow.operators import forecast
from tripflow.plans.forecast_jobs import forecast_latest_month, week_ahead_forecast
from tripflow.plans.workspace import fresh_dir

RUN_DATE = dt.date(2024, 5, 1)
USUAL_SQL = """
WITH demand AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, PULocationID, count(*) AS trips FROM yellow_trips
  WHERE year(tpep_pickup_datetime) = src_year AND month(tpep_pickup_datetime) = src_month
    AND tpep_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY ALL),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
series AS (
  SELECT hour_start, PULocationID, coalesce(trips, 0) AS trips
  FROM hours CROSS JOIN (SELECT DISTINCT PULocationID FROM demand) LEFT JOIN demand USING (hour_start, PULocationID)),
usual AS (SELECT PULocationID, avg(trips) AS usual FROM series WHERE hour_start < '2024-03-01' GROUP BY ALL)
SELECT hour_start, PULocationID, trips, usual FROM series JOIN usual USING (PULocationID) WHERE hour_start >= '2024-03-01'
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_are_about_as_good_as_the_usual_demand_or_better(spark, data_dir, folder):
    rows = week_ahead_forecast(spark, f"{data_dir}/{folder}").toPandas()
    assert_same_rows(rows.drop(columns="prediction"), duck(f"{data_dir}/{folder}", USUAL_SQL))
    assert rows.prediction.notna().all() and (rows.prediction >= 0).all()
    assert ((rows.trips - rows.prediction) ** 2).mean() <= 1.02 * ((rows.trips - rows.usual) ** 2).mean()


def test_later_trips_change_no_forecast(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    cut = dt.datetime(2024, 3, 10)
    later = F.col("tpep_pickup_datetime") >= F.lit(str(cut)).cast("timestamp_ntz")
    # From the cut on, every trip counts three times and starts in a zone that had none before.
    moved = trips.where(later).withColumn("PULocationID", F.lit(999))
    changed = trips.union(trips.where(later)).union(moved)
    keys = ["hour_start", "PULocationID"]
    before, after = (
        forecast_latest_month(df, fresh_dir(spark, "models"), RUN_DATE).toPandas().set_index(keys).prediction for df in (trips, changed)
    )
    hours = before.index.get_level_values("hour_start")
    known = before[hours < cut + dt.timedelta(hours=forecast.WEEK)]
    assert len(known) and abs(after.reindex(known.index) - known).max() < 1e-9
    assert abs(after.reindex(before.index) - before).max() > 1e-6
