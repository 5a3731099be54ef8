"""The hourly route rollup with late trips: files come in month by month, and none loses trips.

A monthly file also holds trips of other months.  The monthly job leaves these
strays out; here they count in the month of their pickup.  Each file is summed
once, into ``filed=<YYYYMM>/year=<Y>/month=<M>`` by pickup month.  These sums are
small and add up, so a month that gets late trips is published anew without
reading its raw trips again, and early trips wait there until their own month's
file comes in.  Trips of months that never get a file, and those without a
pickup, stay set aside.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.calendar import month_index
from tripflow.operators import rollup
from tripflow.plans.rollup_jobs import ROLLUP_OVER_TRIPS, file_months
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.datasets import ROLLUP_SCHEMA, YELLOW, DatasetSpec, rollup_schema
from tripflow.sources.lake import Period, clear_partition, list_months, list_names, read_history, replace_partitions
from tripflow.sources.tables import table

FILED = "filed"
#: Stands for the year and month of trips without a pickup.
NO_PICKUP = 0


def _sums_schema(spec: DatasetSpec) -> T.StructType:
    schema = T.StructType([*ROLLUP_SCHEMA.fields[:7], T.StructField("rows", T.LongType()), T.StructField("qty", T.LongType())])
    for out in rollup.averages(spec):
        schema = schema.add(f"sum_{out}", T.DoubleType()).add(f"n_{out}", T.LongType())
    return schema


def _filed_months(spark: SparkSession, sums_root: str) -> set[Period]:
    """The months whose files have come in."""
    filed = [int(name.split("=")[1]) for name in list_names(spark, sums_root) if name.startswith(f"{FILED}=")]
    return {(month // 100, month % 100) for month in filed}


def _read_sums(spark: SparkSession, sums_root: str, spec: DatasetSpec) -> DataFrame:
    return spark.read.schema(_sums_schema(spec).add(FILED, T.IntegerType())).parquet(sums_root)


def _of_months(months: Iterable[Period]):
    return month_index(F.col("year"), F.col("month")).isin([year * 12 + month - 1 for year, month in months])


def add_file_month(trips: DataFrame, sums_root: str, out_root: str, year: int, month: int, spec: DatasetSpec = YELLOW) -> list[Period]:
    """Take in the file of one month and publish every month that it changes; returns these months.

    ``trips`` are all rows of the file.  Published are its own month, with the trips
    that earlier files held for it, and the months already in for which it holds late
    trips.  Other partitions of ``out_root`` stay untouched.  A file that comes in again
    replaces its former self, and running a stopped call again completes it.
    """
    spark = trips.sparkSession
    filed = f"{sums_root.rstrip('/')}/{FILED}={year * 100 + month}"
    data = _sums_schema(spec)
    # Emptied months keep their folder, so that a stopped call still knows them when it runs again.
    for former in list_months(spark, filed):
        clear_partition(spark, filed, *former, data)
    clear_partition(spark, filed, year, month, data)
    known = {name: F.coalesce(name, F.lit(NO_PICKUP)) for name in ("year", "month")}
    replace_partitions(rollup.rollup_sums(trips, spec).withColumns(known), filed)

    changed = sorted(set(list_months(spark, filed)) & _filed_months(spark, sums_root))
    sums = _read_sums(spark, sums_root, spec).where(_of_months(changed))
    replace_partitions(rollup.from_sums(sums, spec), out_root)
    filled = {(r.year, r.month) for r in sums.select("year", "month").distinct().collect()}
    for empty in set(changed) - filled:
        clear_partition(spark, out_root, *empty, rollup_schema(spec))
    return changed


def set_aside(spark: SparkSession, sums_root: str, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Rows not published, by file month (``filed``, as YYYYMM) and pickup month; both are 0 without a pickup."""
    sums = _read_sums(spark, sums_root, spec).where(~_of_months(_filed_months(spark, sums_root)))
    return sums.groupBy(FILED, "year", "month").agg(F.sum("rows").alias("rows"))


def rollup_with_late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the yellow file months one at a time; the published rollup after the last."""
    trips = table(spark, tables_dir, "yellow_trips")
    sums_root, out_root = fresh_dir(spark, "rollup-sums"), fresh_dir(spark, "rollup")
    for year, month in sorted(file_months(trips)):
        of_file = (F.col("src_year") == year) & (F.col("src_month") == month)
        add_file_month(trips.where(of_file), sums_root, out_root, year, month)
    return read_history(spark, out_root)


# Each trip filed under its pickup's month, if that month has a file.
ROLLUP_WITH_LATE_TRIPS_SQL = f"""
WITH trips AS (
  SELECT * REPLACE (year(tpep_pickup_datetime) AS src_year, month(tpep_pickup_datetime) AS src_month)
  FROM yellow_trips
  WHERE (year(tpep_pickup_datetime), month(tpep_pickup_datetime)) IN (SELECT (src_year, src_month) FROM yellow_trips))
{ROLLUP_OVER_TRIPS}"""
