"""Reports over the published hourly route rollup of the yellow trips.

Each report takes the rollup as published -- non-stray rows only -- and
coarsens it.  The functions of ``(spark, tables_dir)`` derive what they need
from ``yellow_trips`` in the same plan; :func:`reports_from_table` shows the
same reports over a rollup table already written by the monthly job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.calendar import month_index
from tripflow.functions.money import safe_ratio, tip_ratio
from tripflow.operators import rollup, rollup_views
from tripflow.plans.rollup_jobs import PUBLISHED_ROLLUP_SQL, file_months, publish_months
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.datasets import YELLOW
from tripflow.sources.lake import read_history
from tripflow.sources.tables import table


def published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published rollup of every yellow file month, as a DataFrame."""
    return rollup.published_rollup(table(spark, tables_dir, "yellow_trips"), YELLOW)


def counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published yellow trip under its rollup keys, for reports that only sum trips."""
    return rollup.trip_counts(table(spark, tables_dir, "yellow_trips"), YELLOW)


_WITH_ROLLUP = f"WITH rollup AS ({PUBLISHED_ROLLUP_SQL})"


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and calendar hour, over all drop-off zones."""
    return rollup_views.zone_hourly_demand(counted(spark, tables_dir))


ZONE_HOURLY_DEMAND_SQL = f"""{_WITH_ROLLUP}
SELECT year, month, day, hour, PULocationID, CAST(sum(qty) AS BIGINT) AS trips
FROM rollup GROUP BY ALL
"""


def daily_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and active hours per route and pickup date."""
    return rollup_views.daily_route_totals(published(spark, tables_dir))


DAILY_ROUTE_TOTALS_SQL = f"""{_WITH_ROLLUP}
SELECT year, month, day, PULocationID, DOLocationID,
       CAST(sum(qty) AS BIGINT) AS trips, count(*) AS active_hours
FROM rollup GROUP BY ALL
"""


def monthly_zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, route-hours and distinct drop-off zones per pickup zone and month."""
    return rollup_views.monthly_zone_totals(published(spark, tables_dir))


MONTHLY_ZONE_TOTALS_SQL = f"""{_WITH_ROLLUP}
SELECT year, month, PULocationID, CAST(sum(qty) AS BIGINT) AS trips,
       count(*) AS route_hours, count(DISTINCT DOLocationID) AS routes
FROM rollup GROUP BY ALL
"""


def top_routes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest routes of each month."""
    return rollup_views.top_routes(counted(spark, tables_dir), 10)


TOP_ROUTES_PER_MONTH_SQL = f"""{_WITH_ROLLUP},
routes AS (
  SELECT year, month, PULocationID, DOLocationID, CAST(sum(qty) AS BIGINT) AS trips
  FROM rollup WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                 ORDER BY trips DESC, PULocationID, DOLocationID) AS INT) AS rank
  FROM routes)
SELECT year, month, rank, PULocationID, DOLocationID, trips FROM ranked WHERE rank <= 10
"""


def peak_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone, the hour of day with most trips over the whole history."""
    return rollup_views.peak_hour_per_zone(counted(spark, tables_dir))


PEAK_HOUR_PER_ZONE_SQL = f"""{_WITH_ROLLUP},
by_hour AS (
  SELECT PULocationID, hour, CAST(sum(qty) AS BIGINT) AS trips
  FROM rollup WHERE PULocationID IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour) AS r,
         CAST(sum(trips) OVER (PARTITION BY PULocationID) AS BIGINT) AS total_trips
  FROM by_hour)
SELECT PULocationID, hour AS peak_hour, trips AS peak_trips, total_trips FROM ranked WHERE r = 1
"""


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trips per zone, weekday and hour, days without trips counted as zero."""
    trips = table(spark, tables_dir, "yellow_trips")
    return rollup_views.weekday_hour_profile(rollup.trip_counts(trips, YELLOW), trips)


WEEKDAY_HOUR_PROFILE_SQL = f"""{_WITH_ROLLUP},
months AS (SELECT DISTINCT src_year, src_month FROM yellow_trips),
dates AS (
  SELECT unnest(generate_series(make_date(src_year, src_month, 1),
                                make_date(src_year, src_month, 1) + INTERVAL 1 MONTH - INTERVAL 1 DAY,
                                INTERVAL 1 DAY)) AS d
  FROM months),
days AS (SELECT CAST(dayofweek(d) + 1 AS INT) AS dow, count(*) AS days FROM dates GROUP BY 1),
sums AS (
  SELECT PULocationID, dow, hour, CAST(sum(qty) AS BIGINT) AS trips
  FROM rollup WHERE PULocationID IS NOT NULL GROUP BY ALL)
SELECT PULocationID, s.dow, hour, trips, days, trips / days AS mean_trips
FROM sums s LEFT JOIN days USING (dow)
"""


def covered_hours(trips: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """First and last hour start of the file months of ``trips`` (two scalars)."""
    row = trips.agg(
        F.min(month_index(F.col("src_year"), F.col("src_month"))).alias("lo"),
        F.max(month_index(F.col("src_year"), F.col("src_month"))).alias("hi"),
    ).first()
    lo, hi = row.lo, row.hi + 1
    first = dt.datetime(lo // 12, lo % 12 + 1, 1)
    last = dt.datetime(hi // 12, hi % 12 + 1, 1) - dt.timedelta(hours=1)
    return first, last


def hourly_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A complete hourly series of trips per pickup zone, zero where none."""
    trips = table(spark, tables_dir, "yellow_trips")
    first, last = covered_hours(trips)
    return rollup_views.hourly_zero_fill(rollup.trip_counts(trips, YELLOW), first, last)


HOURLY_ZERO_FILL_SQL = f"""{_WITH_ROLLUP},
bounds AS (
  SELECT make_timestamp(min(src_year * 100 + src_month) // 100, min(src_year * 100 + src_month) % 100, 1, 0, 0, 0) AS lo,
         make_timestamp(max(src_year * 100 + src_month) // 100, max(src_year * 100 + src_month) % 100, 1, 0, 0, 0)
           + INTERVAL 1 MONTH - INTERVAL 1 HOUR AS hi
  FROM yellow_trips),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM bounds),
zones AS (SELECT DISTINCT PULocationID FROM rollup WHERE PULocationID IS NOT NULL),
sums AS (
  SELECT make_timestamp(year, month, day, hour, 0, 0) AS hour_start, PULocationID, sum(qty) AS trips
  FROM rollup WHERE PULocationID IS NOT NULL GROUP BY ALL)
SELECT h.hour_start, z.PULocationID, CAST(coalesce(s.trips, 0) AS BIGINT) AS trips
FROM hours h, zones z LEFT JOIN sums s ON s.hour_start = h.hour_start AND s.PULocationID = z.PULocationID
"""


def zone_share_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup zone's share of its month's published trips."""
    return rollup_views.zone_share_of_month(counted(spark, tables_dir))


ZONE_SHARE_OF_MONTH_SQL = f"""{_WITH_ROLLUP},
zones AS (SELECT year, month, PULocationID, CAST(sum(qty) AS BIGINT) AS trips FROM rollup GROUP BY ALL)
SELECT year, month, PULocationID, trips,
       CAST(sum(trips) OVER (PARTITION BY year, month) AS BIGINT) AS month_trips,
       trips / nullif(sum(trips) OVER (PARTITION BY year, month), 0) AS share
FROM zones
"""


def zone_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of trips per pickup zone."""
    return rollup_views.zone_month_over_month(counted(spark, tables_dir))


ZONE_MONTH_OVER_MONTH_SQL = f"""{_WITH_ROLLUP},
m AS (
  SELECT PULocationID, year, month, year * 12 + month - 1 AS idx, CAST(sum(qty) AS BIGINT) AS trips
  FROM rollup WHERE PULocationID IS NOT NULL GROUP BY ALL),
seen AS (SELECT DISTINCT idx FROM m)
SELECT m.PULocationID, m.year, m.month, m.trips,
       CASE WHEN p.trips IS NOT NULL THEN p.trips WHEN s.idx IS NOT NULL THEN 0 END AS prev_trips,
       m.trips - CASE WHEN p.trips IS NOT NULL THEN p.trips WHEN s.idx IS NOT NULL THEN 0 END AS change
FROM m LEFT JOIN m p ON p.PULocationID = m.PULocationID AND p.idx = m.idx - 1
       LEFT JOIN seen s ON s.idx = m.idx - 1
"""


def route_tip_ratio_of_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and month, tip over fare as a ratio of totals next to the
    mean of per-trip ratios that the rollup publishes."""
    trips = rollup.non_stray(table(spark, tables_dir, "yellow_trips"), YELLOW)
    qualifying = trips.filter(
        F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0)
    )
    pickup = F.col(YELLOW.pickup)
    return (
        qualifying.groupBy(
            F.year(pickup).alias("year"), F.month(pickup).alias("month"), "PULocationID", "DOLocationID"
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("tip_amount").alias("_tips"),
            F.sum("fare_amount").alias("_fares"),
            F.avg(tip_ratio(F.col("tip_amount"), F.col("fare_amount"))).alias("mean_of_ratios"),
        )
        .select(
            "year", "month", "PULocationID", "DOLocationID", "trips",
            safe_ratio(F.col("_tips"), F.col("_fares")).alias("ratio_of_sums"),
            "mean_of_ratios",
        )
    )


ROUTE_TIP_RATIO_OF_SUMS_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month,
       PULocationID, DOLocationID, count(*) AS trips,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS ratio_of_sums,
       avg(tip_amount / fare_amount) AS mean_of_ratios
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND year(tpep_pickup_datetime) = src_year
  AND month(tpep_pickup_datetime) = src_month
  AND tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0
GROUP BY ALL
"""


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rollup of all trips, then check it against them month by month."""
    trips, out = table(spark, tables_dir, "yellow_trips"), fresh_dir(spark, "rollup")
    publish_months(trips, out, file_months(trips))
    return rollup_views.reconcile(trips, read_history(spark, out), YELLOW)


ROLLUP_RECONCILIATION_SQL = f"""{_WITH_ROLLUP},
raw AS (
  SELECT src_year, src_month,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND year(tpep_pickup_datetime) = src_year
                          AND month(tpep_pickup_datetime) = src_month AND tpep_dropoff_datetime IS NOT NULL) AS raw_qty,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR year(tpep_pickup_datetime) <> src_year
                          OR month(tpep_pickup_datetime) <> src_month) AS strays
  FROM yellow_trips GROUP BY ALL),
sums AS (SELECT year, month, CAST(sum(qty) AS BIGINT) AS rollup_qty FROM rollup GROUP BY ALL)
SELECT src_year, src_month, raw_qty, coalesce(rollup_qty, 0) AS rollup_qty, strays,
       raw_qty = coalesce(rollup_qty, 0) AS matches
FROM raw LEFT JOIN sums ON sums.year = raw.src_year AND sums.month = raw.src_month
"""


def reports_from_table(spark: SparkSession, rollup_root: str) -> dict[str, DataFrame]:
    """The rollup reports over a rollup table that the monthly job has written."""
    r = read_history(spark, rollup_root)
    return {
        "zone_hourly_demand": rollup_views.zone_hourly_demand(r),
        "daily_route_totals": rollup_views.daily_route_totals(r),
        "monthly_zone_totals": rollup_views.monthly_zone_totals(r),
        "top_routes_per_month": rollup_views.top_routes(r, 10),
        "peak_hour_per_zone": rollup_views.peak_hour_per_zone(r),
        "zone_share_of_month": rollup_views.zone_share_of_month(r),
        "zone_month_over_month": rollup_views.zone_month_over_month(r),
    }
