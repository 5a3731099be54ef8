"""Trip-level enrichment and hourly route rollups over the raw trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import rollup
from tripflow.sources.datasets import FHVHV, GREEN, YELLOW
from tripflow.sources.tables import table

# Calendar keys of a pickup column ``p`` in DuckDB terms (Sunday = 1).
_CALENDAR_SQL = """CAST(year(p) AS INT) AS year, CAST(month(p) AS INT) AS month,
       CAST(day(p) AS INT) AS day, CAST(hour(p) AS INT) AS hour,
       CAST(dayofweek(p) + 1 AS INT) AS dow"""


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow trip with calendar parts of its pickup and its tip ratio."""
    return rollup.enrich(table(spark, tables_dir, "yellow_trips"), YELLOW)


ENRICH_TRIPS_SQL = """
SELECT *,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INT) AS dow,
       CAST(year(tpep_pickup_datetime) AS INT) AS year,
       CAST(month(tpep_pickup_datetime) AS INT) AS month,
       CAST(day(tpep_pickup_datetime) AS INT) AS day,
       CAST(hour(tpep_pickup_datetime) AS INT) AS hour,
       tip_amount / nullif(fare_amount, 0) AS tip_perc
FROM yellow_trips
"""


def hourly_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly route rollup over every yellow trip, strays included."""
    return rollup.hourly_routes(table(spark, tables_dir, "yellow_trips"), YELLOW)


HOURLY_ROUTES_SQL = f"""
SELECT {_CALENDAR_SQL},
       PULocationID, DOLocationID,
       count(tpep_dropoff_datetime) AS qty,
       avg(passenger_count) AS avg_passenger_count,
       avg(trip_distance) AS avg_trip_distance,
       avg(tip_amount / nullif(fare_amount, 0)) AS avg_tip_perc
FROM (SELECT *, tpep_pickup_datetime AS p FROM yellow_trips) t
GROUP BY ALL
"""


def green_hourly_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly route rollup applied to green trips, strays included."""
    return rollup.hourly_routes(table(spark, tables_dir, "green_trips"), GREEN)


GREEN_HOURLY_ROUTES_SQL = f"""
SELECT {_CALENDAR_SQL},
       PULocationID, DOLocationID,
       count(lpep_dropoff_datetime) AS qty,
       avg(passenger_count) AS avg_passenger_count,
       avg(trip_distance) AS avg_trip_distance,
       avg(tip_amount / nullif(fare_amount, 0)) AS avg_tip_perc
FROM (SELECT *, lpep_pickup_datetime AS p FROM green_trips) t
GROUP BY ALL
"""


def fhvhv_hourly_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly route rollup of non-stray high-volume for-hire trips."""
    return rollup.published_rollup(table(spark, tables_dir, "fhvhv_trips"), FHVHV)


FHVHV_HOURLY_ROUTES_SQL = f"""
SELECT {_CALENDAR_SQL},
       CAST(PULocationID AS INT) AS PULocationID, CAST(DOLocationID AS INT) AS DOLocationID,
       count(dropoff_datetime) AS qty,
       avg(trip_miles) AS avg_trip_miles,
       avg(tips / nullif(base_passenger_fare, 0)) AS avg_tip_perc
FROM (SELECT *, pickup_datetime AS p FROM fhvhv_trips
      WHERE pickup_datetime IS NOT NULL
        AND year(pickup_datetime) = src_year AND month(pickup_datetime) = src_month) t
GROUP BY ALL
"""


def stray_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per yellow file month, the rows a rollup must not publish, by kind."""
    return rollup.stray_counts(table(spark, tables_dir, "yellow_trips"), YELLOW)


STRAY_REPORT_SQL = """
WITH t AS (
  SELECT src_year, src_month, tpep_pickup_datetime AS p,
         src_year * 12 + src_month - 1 AS filed,
         year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - 1 AS picked
  FROM yellow_trips)
SELECT src_year, src_month, count(*) AS rows,
       count(*) FILTER (WHERE p IS NULL) AS null_pickup,
       count(*) FILTER (WHERE picked < filed) AS earlier,
       count(*) FILTER (WHERE picked > filed) AS later,
       count(*) FILTER (WHERE p IS NULL OR picked <> filed) AS strays
FROM t GROUP BY src_year, src_month
"""
