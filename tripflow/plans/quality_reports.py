"""Validation, deduplication, sampling and sketch reports over the yellow trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import quality, sketches
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.datasets import YELLOW
from tripflow.sources.tables import table


def validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every yellow trip, write the clean and quarantine tables, and
    count the rows filed under each rule."""
    root = fresh_dir(spark, "checked")
    quality.write_checked(table(spark, tables_dir, "yellow_trips"), root, YELLOW)
    return quality.rule_counts(spark.read.parquet(root).select("rule"))


VALIDATE_TRIPS_SQL = """
WITH t AS (
  SELECT CASE WHEN p IS NULL THEN 'pickup_null'
              WHEN year(p) <> src_year OR month(p) <> src_month THEN 'stray'
              WHEN d IS NULL THEN 'dropoff_null'
              WHEN d < p THEN 'dropoff_before_pickup'
              WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 'zone_null'
              WHEN fare_amount < 0 THEN 'negative_amount'
              WHEN trip_distance < 0 OR trip_distance > 500 THEN 'distance_out_of_range'
              ELSE 'ok' END AS rule
  FROM (SELECT *, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips) x),
rules(rule) AS (VALUES ('pickup_null'), ('stray'), ('dropoff_null'), ('dropoff_before_pickup'),
                       ('zone_null'), ('negative_amount'), ('distance_out_of_range'), ('ok'))
SELECT r.rule, count(t.rule) AS rows FROM rules r LEFT JOIN t USING (rule) GROUP BY r.rule
"""


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct rows of the yellow trips."""
    return quality.dedupe(table(spark, tables_dir, "yellow_trips"))


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"


def sample_trips_by_month(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible 1 % sample of the yellow rows, each copy drawn on its own.

    Draws depend on the rows alone, so the sample survives a rewrite of the table's files."""
    return quality.sample_rows(table(spark, tables_dir, "yellow_trips"), fraction, seed)


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct routes and pickup zones per month."""
    return sketches.distinct_routes(table(spark, tables_dir, "yellow_trips"))


def approx_tip_ratio_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the tip ratio per month."""
    return sketches.tip_ratio_quantiles(table(spark, tables_dir, "yellow_trips"))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of trip distance per pickup zone."""
    return sketches.distance_quantiles(table(spark, tables_dir, "yellow_trips"))


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones with at least 5 % of a month's trips and their shares."""
    return sketches.heavy_pickup_zones(table(spark, tables_dir, "yellow_trips"), 0.05)


APPROX_TOP_PICKUP_ZONES_SQL = """
WITH c AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month,
         PULocationID, count(*) AS n
  FROM yellow_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND year(tpep_pickup_datetime) = src_year
    AND month(tpep_pickup_datetime) = src_month AND PULocationID IS NOT NULL
  GROUP BY ALL),
s AS (SELECT year, month, PULocationID, n / sum(n) OVER (PARTITION BY year, month) AS share FROM c)
SELECT year, month, PULocationID, share FROM s WHERE share >= 0.05
"""
