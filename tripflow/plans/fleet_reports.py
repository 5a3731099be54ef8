"""Reports across the yellow, green, for-hire and high-volume for-hire tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import overlaps, trip_metrics
from tripflow.sources.datasets import spec
from tripflow.sources.tables import table

# Pickup and drop-off columns of each trip table, for the DuckDB renderings.
_TIMES = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("fhv_trips", "pickup_datetime", "dropOff_datetime"),
    "fhvhv": ("fhvhv_trips", "pickup_datetime", "dropoff_datetime"),
}


def _non_stray(p: str) -> str:
    return f"{p} IS NOT NULL AND year({p}) = src_year AND month({p}) = src_month"


def _trips(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: table(spark, tables_dir, _TIMES[n][0]) for n in names}


def dataset_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, trips, completed trips and distinct rows per dataset and file month."""
    return trip_metrics.dataset_monthly_volume(_trips(spark, tables_dir, ("yellow", "green", "fhv", "fhvhv")))


def _volume_sql(name: str) -> str:
    t, p, d = _TIMES[name]
    return f"""
SELECT '{name}' AS dataset, a.src_year, a.src_month, a.rows, a.trips, a.completed, b.distinct_rows
FROM (SELECT src_year, src_month, count(*) AS rows,
             count(*) FILTER (WHERE {_non_stray(p)}) AS trips,
             count(*) FILTER (WHERE {_non_stray(p)} AND {d} IS NOT NULL) AS completed
      FROM {t} GROUP BY ALL) a
JOIN (SELECT src_year, src_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL) b
  USING (src_year, src_month)"""


DATASET_MONTHLY_VOLUME_SQL = "\nUNION ALL".join(_volume_sql(n) for n in ("yellow", "green", "fhv", "fhvhv"))


def all_datasets_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stray pickups per hour for all four datasets side by side."""
    return trip_metrics.hourly_volume(_trips(spark, tables_dir, ("yellow", "green", "fhv", "fhvhv")))


ALL_DATASETS_HOURLY_VOLUME_SQL = (
    "WITH h AS ("
    + "\nUNION ALL".join(
        f"\nSELECT date_trunc('hour', {p}) AS hour_start, '{n}' AS dataset FROM {t} WHERE {_non_stray(p)}"
        for n, (t, p, _) in _TIMES.items()
    )
    + ")\nSELECT hour_start, "
    + ", ".join(f"count(*) FILTER (WHERE dataset = '{n}') AS {n}" for n in _TIMES)
    + ", count(*) AS total FROM h GROUP BY hour_start"
)


def fhv_hourly_zone_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire dispatches per pickup hour and zone, dispatches without zone kept."""
    return trip_metrics.zone_hourly_volume(table(spark, tables_dir, "fhv_trips"), spec("fhv"))


FHV_HOURLY_ZONE_VOLUME_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour_start, CAST(PUlocationID AS INT) AS PULocationID,
       count(*) AS trips, count(DOlocationID) AS with_dropoff_zone
FROM fhv_trips WHERE {_non_stray('pickup_datetime')} GROUP BY ALL
"""


def fhv_missing_zone_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of for-hire dispatches without pickup or drop-off zone per file month."""
    return trip_metrics.missing_zone_rate(table(spark, tables_dir, "fhv_trips"), spec("fhv"))


FHV_MISSING_ZONE_RATE_SQL = """
SELECT src_year, src_month, count(*) AS rows,
       count(*) FILTER (WHERE PUlocationID IS NULL) AS pu_missing,
       count(*) FILTER (WHERE DOlocationID IS NULL) AS do_missing,
       count(*) FILTER (WHERE PUlocationID IS NULL AND DOlocationID IS NULL) AS both_missing,
       count(*) FILTER (WHERE PUlocationID IS NULL) / count(*) AS pu_missing_share
FROM fhv_trips GROUP BY ALL
"""

# DuckDB rendering of base-number normalisation: trim white space, upper-case.
_NORM = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def base_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per normalised dispatching base and file month, for-hire and high-volume."""
    return trip_metrics.base_monthly_volume(_trips(spark, tables_dir, ("fhv", "fhvhv")))


BASE_MONTHLY_VOLUME_SQL = "\nUNION ALL".join(
    f"\nSELECT '{n}' AS dataset, {_NORM.format(c='dispatching_base_num')} AS base, src_year, src_month, "
    f"count(*) AS trips FROM {n}_trips GROUP BY ALL"
    for n in ("fhv", "fhvhv")
)


def fhv_base_affiliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file month, how often the dispatching base differs from the affiliated one."""
    return trip_metrics.base_affiliation(table(spark, tables_dir, "fhv_trips"))


FHV_BASE_AFFILIATION_SQL = f"""
WITH t AS (SELECT src_year, src_month, Affiliated_base_number AS raw_aff,
                  {_NORM.format(c='dispatching_base_num')} AS disp,
                  {_NORM.format(c='Affiliated_base_number')} AS aff FROM fhv_trips)
SELECT src_year, src_month, count(*) AS rows,
       count(*) FILTER (WHERE raw_aff IS NULL) AS affiliated_missing,
       count(*) FILTER (WHERE disp IS NOT NULL AND aff IS NOT NULL AND disp = aff) AS same_base,
       count(*) FILTER (WHERE disp IS NOT NULL AND aff IS NOT NULL AND disp <> aff) AS other_base
FROM t GROUP BY ALL
"""


def fhvhv_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider wait from request to pickup per licence and file month."""
    return trip_metrics.wait_times(table(spark, tables_dir, "fhvhv_trips"))


FHVHV_WAIT_TIMES_SQL = f"""
WITH t AS (SELECT hvfhs_license_num, src_year, src_month,
                  date_diff('microsecond', request_datetime, pickup_datetime) / 1000000.0 AS wait
           FROM fhvhv_trips WHERE {_non_stray('pickup_datetime')} AND request_datetime IS NOT NULL)
SELECT hvfhs_license_num, src_year, src_month, count(*) AS trips,
       avg(wait) AS mean_wait_s, max(wait) AS max_wait_s, count(*) FILTER (WHERE wait < 0) AS negative_waits
FROM t GROUP BY ALL
"""


def fhvhv_driver_pay_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver pay as a share of passenger fare per licence and file month."""
    return trip_metrics.driver_pay_share(table(spark, tables_dir, "fhvhv_trips"))


FHVHV_DRIVER_PAY_SHARE_SQL = f"""
SELECT hvfhs_license_num, src_year, src_month, count(*) AS trips,
       sum(base_passenger_fare) AS fare_total, sum(driver_pay) AS pay_total,
       sum(driver_pay) / nullif(sum(base_passenger_fare), 0) AS pay_share, sum(tips) AS tips_total
FROM fhvhv_trips
WHERE {_non_stray('pickup_datetime')} AND driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL
GROUP BY ALL
"""


def zone_dataset_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and month by yellow, green and high-volume services."""
    return trip_metrics.zone_dataset_share(_trips(spark, tables_dir, ("yellow", "green", "fhvhv")))


ZONE_DATASET_SHARE_SQL = (
    "WITH z AS ("
    + "\nUNION ALL".join(
        f"\nSELECT CAST(year({p}) AS INT) AS year, CAST(month({p}) AS INT) AS month, "
        f"CAST(PULocationID AS INT) AS PULocationID, '{n}' AS dataset FROM {t} "
        f"WHERE {_non_stray(p)} AND PULocationID IS NOT NULL"
        for n, (t, p, _) in _TIMES.items()
        if n != "fhv"
    )
    + """)
SELECT year, month, PULocationID,
       count(*) FILTER (WHERE dataset = 'yellow') AS yellow,
       count(*) FILTER (WHERE dataset = 'green') AS green,
       count(*) FILTER (WHERE dataset = 'fhvhv') AS fhvhv,
       count(*) FILTER (WHERE dataset = 'yellow') / count(*) AS yellow_share
FROM z GROUP BY ALL"""
)


def late_filed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per dataset by months between pickup month and file month."""
    return trip_metrics.filing_lag(_trips(spark, tables_dir, ("yellow", "green", "fhv", "fhvhv")))


LATE_FILED_TRIPS_SQL = (
    "WITH l AS ("
    + "\nUNION ALL".join(
        f"\nSELECT '{n}' AS dataset, CAST((src_year * 12 + src_month) - (year({p}) * 12 + month({p})) AS INT) "
        f"AS lag_months FROM {t} WHERE {p} IS NOT NULL"
        for n, (t, p, _) in _TIMES.items()
    )
    + ")\nSELECT dataset, lag_months, count(*) AS rows FROM l GROUP BY ALL"
)


def trip_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow rows per file month and trip duration band."""
    return trip_metrics.duration_profile(table(spark, tables_dir, "yellow_trips"), spec("yellow"))


TRIP_DURATION_PROFILE_SQL = """
WITH t AS (SELECT src_year, src_month, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
                  date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us
           FROM yellow_trips)
SELECT src_year, src_month,
       CASE WHEN p IS NULL OR d IS NULL THEN 'missing'
            WHEN us < 0 THEN 'negative' WHEN us = 0 THEN 'zero'
            WHEN us < 3600000000 THEN 'under_1h' WHEN us < 86400000000 THEN '1h_to_1d'
            ELSE 'over_1d' END AS band,
       count(*) AS rows
FROM t GROUP BY ALL
"""

# Data columns of yellow_trips, in table order.
YELLOW_DATA_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
)


def null_profile_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL values per yellow file month and column."""
    return trip_metrics.null_profile(table(spark, tables_dir, "yellow_trips"))


NULL_PROFILE_BY_MONTH_SQL = "\nUNION ALL".join(
    f"\nSELECT src_year, src_month, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM yellow_trips GROUP BY src_year, src_month"
    for c in YELLOW_DATA_COLUMNS
)


def text_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and tips per normalised text-era payment kind and file month."""
    return trip_metrics.payment_mix(table(spark, tables_dir, "yellow_text_trips"))


TEXT_PAYMENT_MIX_SQL = f"""
WITH t AS (
  SELECT src_year, src_month, payment_type, {_NORM.format(c='payment_type')} AS code,
         regexp_replace(tip_amount, '^\\s+|\\s+$', '', 'g') AS tip_text
  FROM yellow_text_trips)
SELECT src_year, src_month,
       CASE WHEN payment_type IS NULL THEN 'unknown'
            WHEN code IN ('CASH', 'CSH', 'CAS') THEN 'cash'
            WHEN code IN ('CRD', 'CREDIT', 'CRE') THEN 'card'
            WHEN code IN ('NO CHARGE', 'NOC') THEN 'no_charge'
            WHEN code IN ('DISPUTE', 'DIS') THEN 'dispute'
            ELSE 'other' END AS payment,
       count(*) AS rows,
       sum(CASE WHEN regexp_full_match(tip_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN TRY_CAST(tip_text AS DOUBLE) END) AS tips
FROM t GROUP BY ALL
"""


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's peak of trips under way at once per dataset: the vehicles that its busiest moment needs."""
    return overlaps.peak_under_way(_trips(spark, tables_dir, _TIMES))


TRIPS_UNDER_WAY_SQL = (
    "WITH trips AS ("
    + "\nUNION ALL".join(
        f"\nSELECT '{n}' AS dataset, {p} AS p, {d} AS d FROM {t} WHERE {_non_stray(p)} AND {d} > {p}"
        for n, (t, p, d) in _TIMES.items()
    )
    + """),
days AS (SELECT DISTINCT dataset, CAST(p AS DATE) AS date FROM trips),
changes AS (SELECT dataset, p AS t, 1 AS change FROM trips UNION ALL SELECT dataset, d, -1 FROM trips
            UNION ALL SELECT dataset, CAST(date AS TIMESTAMP), 0 FROM days),
instants AS (SELECT dataset, t, sum(change) AS change FROM changes GROUP BY ALL),
levels AS (SELECT dataset, t, CAST(sum(change) OVER (PARTITION BY dataset ORDER BY t) AS BIGINT) AS under_way FROM instants),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, CAST(t AS DATE) ORDER BY under_way DESC, t) AS nth FROM levels)
SELECT dataset, date, under_way AS peak_trips, t AS peak_at
FROM days JOIN ranked USING (dataset) WHERE CAST(t AS DATE) = date AND nth = 1"""
)


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of yellow trips per route and month that could have shared a cab, to judge where ride sharing would pay."""
    return overlaps.shareable_pairs(table(spark, tables_dir, "yellow_trips"))


SHAREABLE_TRIPS_SQL = f"""
WITH trips AS (
  SELECT CAST(year(p) AS INT) AS year, CAST(month(p) AS INT) AS month, PULocationID, DOLocationID, p
  FROM (SELECT DISTINCT *, tpep_pickup_datetime AS p FROM yellow_trips
        WHERE {_non_stray('tpep_pickup_datetime')} AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)),
gaps AS (SELECT *, coalesce(p - lag(p) OVER w > INTERVAL 5 MINUTE, false) AS apart FROM trips
         WINDOW w AS (PARTITION BY year, month, PULocationID, DOLocationID ORDER BY p)),
chains AS (SELECT *, sum(CAST(apart AS INT)) OVER (
             PARTITION BY year, month, PULocationID, DOLocationID ORDER BY p ROWS UNBOUNDED PRECEDING) AS chain FROM gaps),
sizes AS (SELECT year, month, PULocationID, DOLocationID, chain, count(*) AS n FROM chains GROUP BY ALL)
SELECT year, month, PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY ALL
"""
