"""The arriving-file source and event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.calendar import wallclock_from_micros, wallclock_micros
from tripflow.sources.datasets import YELLOW_RAW_SCHEMA



def trip_stream(
    spark: SparkSession, landing: str, schema: T.StructType = YELLOW_RAW_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Trip rows of the Parquet files arriving in ``landing``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def event_time(wallclock: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as the ``timestamp`` instant with the same
    reading in UTC, for watermarks (which need ``timestamp``).  The mapping
    ignores the session zone, so no daylight-saving gap or overlap moves it."""
    return F.timestamp_micros(wallclock_micros(wallclock))


def wallclock(instant: Column) -> Column:
    """Inverse of :func:`event_time`: the UTC reading of ``instant`` as ``timestamp_ntz``."""
    return wallclock_from_micros(F.unix_micros(instant))
