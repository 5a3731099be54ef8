"""The monthly rollup job, its backfill, and the lake reads and writes they use.

``run_monthly_rollup`` is the production job: it reads only the requested
file months of the yellow lake, publishes the hourly route rollup of their
non-stray rows into ``year=/month=`` partitions, replaces only those
partitions, and reports stray rows per file month.  Because strays are never
published, every output partition belongs to a requested month, and running
months in any order or twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.timeparse import parse_wallclock
from tripflow.operators import rollup
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.conform import yellow_history
from tripflow.sources.datasets import FHVHV, GREEN, YELLOW, DatasetSpec, rollup_schema, trip_schema
from tripflow.sources.ingest import ingest_filed_rows
from tripflow.sources.lake import (
    check_periods,
    clear_partition,
    dataset_root,
    list_months,
    read_history,
    read_months,
    replace_partitions,
)
from tripflow.sources.tables import table

STRAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("src_year", T.IntegerType()),
        T.StructField("src_month", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_pickup", T.LongType()),
        T.StructField("earlier", T.LongType()),
        T.StructField("later", T.LongType()),
        T.StructField("strays", T.LongType()),
    ]
)


def run_monthly_rollup(
    spark: SparkSession,
    lake_root: str,
    out_root: str,
    periods: Iterable[Sequence[int]],
    spec: DatasetSpec = YELLOW,
) -> DataFrame:
    """Publish the hourly route rollup of the given file months of a dataset
    (yellow unless ``spec`` names another).

    ``lake_root`` holds ``<dataset>/year=Y/month=M`` partitions; ``out_root`` is
    the published rollup table.  All three arguments are required and are
    checked before anything is read.  Only the requested months are read,
    only their partitions are replaced, and strays are never published.  A month
    that has nothing else gets an empty partition, so it counts as published.
    Returns the stray counts per requested file month (a small DataFrame,
    one row per month).
    """
    if not lake_root or not out_root:
        raise ValueError("lake_root and out_root are required")
    months = check_periods(periods)
    trips = read_months(spark, dataset_root(lake_root, spec.name), months, schema=trip_schema(spec))
    return publish_months(trips, out_root, months, spec)


def publish_months(trips: DataFrame, out_root: str, months: Iterable[Sequence[int]], spec: DatasetSpec = YELLOW) -> DataFrame:
    """:func:`run_monthly_rollup` for trips at hand that carry their file month.

    ``months`` names the file months that ``trips`` may hold.
    """
    spark = trips.sparkSession
    replace_partitions(rollup.published_rollup(trips, spec), out_root)
    # The stray report is its own aggregate rather than metrics observed
    # during the write: accumulated metrics can count twice when lost shuffle
    # files are recomputed, an aggregate cannot.  Its scan reads only the
    # pickup and the file month.
    found = {
        (r.src_year, r.src_month): r
        for r in rollup.stray_counts(trips.select(spec.pickup, "src_year", "src_month"), spec).collect()
    }
    rows = []
    for y, m in sorted(months):
        r = found.get((y, m))
        if r is None or r.rows == r.strays:
            clear_partition(spark, out_root, y, m, rollup_schema(spec))
        rows.append((y, m, r.rows, r.null_pickup, r.earlier, r.later, r.strays) if r else (y, m, 0, 0, 0, 0, 0))
    return spark.createDataFrame(rows, STRAY_COUNTS_SCHEMA)


def pending_months(
    spark: SparkSession,
    lake_root: str,
    out_root: str,
    published: Iterable[Sequence[int]] = (),
    spec: DatasetSpec = YELLOW,
) -> list:
    """File months of a dataset in the lake that have no published partition
    yet, from the two directory listings only."""
    done = set(list_months(spark, out_root)) | {(int(y), int(m)) for y, m in published}
    return [p for p in list_months(spark, dataset_root(lake_root, spec.name)) if p not in done]


def backfill_rollup(
    spark: SparkSession,
    lake_root: str,
    out_root: str,
    published: Iterable[Sequence[int]] = (),
    spec: DatasetSpec = YELLOW,
) -> DataFrame | None:
    """Roll up every lake month of a dataset not yet published, all in one job.

    Months already published (found in ``out_root`` or listed in
    ``published``) are skipped, so a rerun after a stop completes the rest.
    The result equals running :func:`run_monthly_rollup` month by month, in
    any order.  Returns the stray counts, or None when nothing was pending.
    """
    todo = pending_months(spark, lake_root, out_root, published, spec)
    if not todo:
        return None
    return run_monthly_rollup(spark, lake_root, out_root, todo, spec)


def file_months(df: DataFrame) -> list[tuple[int, int]]:
    """Distinct file months of a trip table (one small row per month)."""
    return [(r.src_year, r.src_month) for r in df.select("src_year", "src_month").dropna().distinct().collect()]


def _published_from(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Publish every file month of ``trips`` to a new rollup table and read it back."""
    out = fresh_dir(trips.sparkSession, "rollup")
    publish_months(trips, out, file_months(trips), spec)
    return read_history(trips.sparkSession, out, rollup_schema(spec))


def monthly_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rollup of every yellow file month and read the table back."""
    return _published_from(table(spark, tables_dir, "yellow_trips"))


def green_monthly_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the hourly route rollup of every green file month, strays left
    out as for yellow, and read the table back."""
    return _published_from(table(spark, tables_dir, "green_trips"), GREEN)


def fhvhv_monthly_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the hourly route rollup of every high-volume for-hire file month
    (completed trips, mean miles, mean tip over base fare), strays left out,
    and read the table back with its declared schema."""
    return _published_from(table(spark, tables_dir, "fhvhv_trips"), FHVHV)


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition of the published rollup, read with its declared schema."""
    return monthly_rollup_job(spark, tables_dir)


def backfill_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rollup of all yellow months of both eras; read the table back."""
    return _published_from(conform_yellow_history(spark, tables_dir))


def scan_month(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[int, int]] = ((2024, 1), (2024, 2))) -> DataFrame:
    """Rows of the requested yellow file months, stored and read by their lake partitions."""
    trips, lake = table(spark, tables_dir, "yellow_trips"), fresh_dir(spark, "lake")
    wanted = [(F.col("src_year") == year) & (F.col("src_month") == month) for year, month in check_periods(periods)]
    ingest_filed_rows(trips.where(reduce(Column.__or__, wanted)), lake, "yellow")
    return read_months(spark, dataset_root(lake, "yellow"), periods)


def conform_yellow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both yellow eras as one table of declared columns and types."""
    return yellow_history(table(spark, tables_dir, "yellow_trips"), table(spark, tables_dir, "yellow_text_trips"))


# DuckDB rendering of the published rollup over a view ``trips`` of declared
# yellow columns: non-stray rows grouped by pickup hour and route.
ROLLUP_OVER_TRIPS = """
SELECT CAST(year(p) AS INT) AS year, CAST(month(p) AS INT) AS month,
       CAST(day(p) AS INT) AS day, CAST(hour(p) AS INT) AS hour,
       CAST(dayofweek(p) + 1 AS INT) AS dow,
       PULocationID, DOLocationID,
       count(tpep_dropoff_datetime) AS qty,
       avg(passenger_count) AS avg_passenger_count,
       avg(trip_distance) AS avg_trip_distance,
       avg(tip_amount / nullif(fare_amount, 0)) AS avg_tip_perc
FROM (SELECT *, tpep_pickup_datetime AS p FROM trips
      WHERE tpep_pickup_datetime IS NOT NULL
        AND year(tpep_pickup_datetime) = src_year
        AND month(tpep_pickup_datetime) = src_month) t
GROUP BY ALL
"""

# The published rollup of yellow_trips, as a query in its own right.
PUBLISHED_ROLLUP_SQL = f"WITH trips AS (SELECT * FROM yellow_trips) {ROLLUP_OVER_TRIPS}"

MONTHLY_ROLLUP_JOB_SQL = PUBLISHED_ROLLUP_SQL
SCAN_HISTORY_SQL = PUBLISHED_ROLLUP_SQL

SCAN_MONTH_SQL = """
SELECT * FROM yellow_trips
WHERE (src_year = 2024 AND src_month = 1) OR (src_year = 2024 AND src_month = 2)
"""

# Strict reading of text-era yellow rows: exact time layout, plain numbers.
_TEXT_TIME = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND NOT starts_with({c}, '0000') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)
_TEXT_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_TEXT_DOUBLE = (
    "CASE WHEN regexp_full_match(" + _TEXT_TRIM + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN TRY_CAST(" + _TEXT_TRIM + " AS DOUBLE) END"
)
_TEXT_INT = (
    "CASE WHEN regexp_full_match(" + _TEXT_TRIM + ", '[+-]?[0-9]+') "
    "THEN TRY_CAST(" + _TEXT_TRIM + " AS INT) END"
)


def _text(kind: str, col: str) -> str:
    return {"time": _TEXT_TIME, "double": _TEXT_DOUBLE, "int": _TEXT_INT}[kind].format(c=col)


# Text-era yellow rows with every column in place and the declared ones typed.
CONFORM_TEXT_YELLOW_SQL = f"""
SELECT src_year, src_month, VendorID,
       {_text('time', 'tpep_pickup_datetime')} AS tpep_pickup_datetime,
       {_text('time', 'tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
       {_text('double', 'passenger_count')} AS passenger_count,
       {_text('double', 'trip_distance')} AS trip_distance,
       {_text('int', 'PULocationID')} AS PULocationID,
       {_text('int', 'DOLocationID')} AS DOLocationID,
       payment_type,
       {_text('double', 'fare_amount')} AS fare_amount,
       {_text('double', 'tip_amount')} AS tip_amount,
       total_amount
FROM yellow_text_trips
"""

_DECLARED = (
    "src_year, src_month, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, "
    "passenger_count, trip_distance, fare_amount, tip_amount"
)

CONFORM_YELLOW_HISTORY_SQL = f"""
SELECT {_DECLARED} FROM yellow_trips
UNION ALL
SELECT {_DECLARED} FROM ({CONFORM_TEXT_YELLOW_SQL}) x
"""

BACKFILL_ROLLUP_SQL = f"WITH trips AS ({CONFORM_YELLOW_HISTORY_SQL}) {ROLLUP_OVER_TRIPS}"


def parse_pickup_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-era pickup times as stored next to their strict wall-clock parse."""
    pickup = F.col("tpep_pickup_datetime")
    return table(spark, tables_dir, "yellow_text_trips").select(
        pickup.alias("raw"), parse_wallclock(pickup).alias("pickup")
    )


PARSE_PICKUP_TIME_SQL = (
    f"SELECT tpep_pickup_datetime AS raw, {_text('time', 'tpep_pickup_datetime')} AS pickup FROM yellow_text_trips"
)

GREEN_MONTHLY_ROLLUP_JOB_SQL = """
SELECT CAST(year(p) AS INT) AS year, CAST(month(p) AS INT) AS month,
       CAST(day(p) AS INT) AS day, CAST(hour(p) AS INT) AS hour,
       CAST(dayofweek(p) + 1 AS INT) AS dow,
       PULocationID, DOLocationID,
       count(lpep_dropoff_datetime) AS qty,
       avg(passenger_count) AS avg_passenger_count,
       avg(trip_distance) AS avg_trip_distance,
       avg(tip_amount / nullif(fare_amount, 0)) AS avg_tip_perc
FROM (SELECT *, lpep_pickup_datetime AS p FROM green_trips
      WHERE lpep_pickup_datetime IS NOT NULL
        AND year(lpep_pickup_datetime) = src_year
        AND month(lpep_pickup_datetime) = src_month) t
GROUP BY ALL
"""
