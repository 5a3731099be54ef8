"""The hourly route rollup and the stray rule.

The rollup summarises trips per pickup calendar hour and route (pickup zone,
drop-off zone): ``qty`` counts trips with a recorded drop-off, and each
average has its own denominator (its non-NULL values), so only ``qty`` can be
summed to a coarser grain.

A *stray* is a row whose pickup is NULL or falls outside the month of the
file it was filed in.  Published rollup partitions hold non-stray rows only,
so rolling up one file month can never overwrite another month's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.calendar import CALENDAR_KEYS, calendar_parts, in_file_month, month_index
from tripflow.functions.money import tip_ratio
from tripflow.functions.timeparse import as_wallclock
from tripflow.sources.datasets import ROLLUP_KEYS, YELLOW, DatasetSpec


def pickup_time(trips: DataFrame, spec: DatasetSpec = YELLOW) -> Column:
    """The wall-clock pickup of ``trips`` whatever its stored type."""
    return as_wallclock(F.col(spec.pickup), trips.schema[spec.pickup].dataType)


def dropoff_time(trips: DataFrame, spec: DatasetSpec = YELLOW) -> Column:
    return as_wallclock(F.col(spec.dropoff), trips.schema[spec.dropoff].dataType)


def is_published(trips: DataFrame, spec: DatasetSpec = YELLOW) -> Column:
    """True for rows whose pickup lies in their file month (non-strays)."""
    return in_file_month(pickup_time(trips, spec), F.col("src_year"), F.col("src_month"))


def non_stray(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Rows that may be published: pickup non-NULL and in the file month."""
    return trips.filter(is_published(trips, spec))


def enrich(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Every trip with its pickup as wall-clock time plus dow, year, month,
    day, hour and ``tip_perc``.  No row is filtered and nothing raises."""
    with_time = trips.withColumn(spec.pickup, pickup_time(trips, spec))
    parts = calendar_parts(with_time[spec.pickup])
    derived = {k: parts[k] for k in ("dow", "year", "month", "day", "hour")}
    return with_time.withColumns({**derived, "tip_perc": tip_ratio(F.col(spec.tip), F.col(spec.fare))})


def hourly_routes(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Trips per pickup calendar hour and route, all input rows included.

    NULL keys form their own groups (a NULL pickup gives NULL calendar
    keys).  ``qty`` counts non-NULL drop-offs and may be 0; averages skip
    NULLs and are NULL when a group has none; ``avg_tip_perc`` is the mean of
    per-trip ratios.  The aggregate is algebraic, so Spark combines rows
    map-side before the single shuffle and a hot zone costs no more than a
    cold one.
    """
    aggs = [F.count("_dropoff").alias("qty")]
    aggs += [F.avg(f"_m_{out}").alias(out) for out in averages(spec)]
    return _keyed(trips, spec).groupBy(*ROLLUP_KEYS).agg(*aggs)


def averages(spec: DatasetSpec = YELLOW) -> list[str]:
    """The averages in a dataset's rollup, in output order."""
    return [out for out, _ in spec.averages] + (["avg_tip_perc"] if spec.tip else [])


def _keyed(trips: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every trip's rollup keys, drop-off and the values that its averages take."""
    pickup = pickup_time(trips, spec)
    parts = calendar_parts(pickup)
    measures = [F.col(src).alias(f"_m_{out}") for out, src in spec.averages]
    if spec.tip:
        measures.append(tip_ratio(F.col(spec.tip), F.col(spec.fare)).alias("_m_avg_tip_perc"))
    return trips.select(
        *[parts[k].alias(k) for k in CALENDAR_KEYS],
        F.col(spec.pickup_zone).try_cast("int").alias("PULocationID"),
        F.col(spec.dropoff_zone).try_cast("int").alias("DOLocationID"),
        dropoff_time(trips, spec).alias("_dropoff"),
        *measures,
    )


def rollup_sums(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """What :func:`hourly_routes` divides: ``rows``, ``qty``, and the sum and number of values of each average.

    Unlike averages, these of several files add up (:func:`from_sums`).
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.count("_dropoff").alias("qty")]
    for out in averages(spec):
        aggs += [F.sum(f"_m_{out}").alias(f"sum_{out}"), F.count(f"_m_{out}").alias(f"n_{out}")]
    return _keyed(trips, spec).groupBy(*ROLLUP_KEYS).agg(*aggs)


def from_sums(sums: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """The rollup of all trips behind several files' :func:`rollup_sums`."""
    means = [F.try_divide(F.sum(f"sum_{out}"), F.sum(f"n_{out}")).alias(out) for out in averages(spec)]
    return sums.groupBy(*ROLLUP_KEYS).agg(F.sum("qty").alias("qty"), *means)


def published_rollup(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """The rollup as published: :func:`hourly_routes` over non-stray rows."""
    return hourly_routes(non_stray(trips, spec), spec)


def trip_counts(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """The rollup keys of each non-stray trip with its ``qty``: 1 if it has a drop-off, else 0.

    Summed to any grain coarser than the rollup this equals the rollup's ``qty``,
    without grouping by hour and route first, which combines few rows.
    """
    kept = non_stray(trips, spec)
    parts = calendar_parts(pickup_time(kept, spec))
    return kept.select(
        *[parts[k].alias(k) for k in CALENDAR_KEYS],
        F.col(spec.pickup_zone).try_cast("int").alias("PULocationID"),
        F.col(spec.dropoff_zone).try_cast("int").alias("DOLocationID"),
        dropoff_time(kept, spec).isNotNull().cast("long").alias("qty"),
    )


def stray_counts(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Per file month: rows, NULL pickups, pickups before and after the file
    month, and their total ``strays`` -- the rows a rollup must not publish."""
    pickup = pickup_time(trips, spec)
    filed = month_index(F.col("src_year"), F.col("src_month"))
    picked = month_index(F.year(pickup), F.month(pickup))

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return (
        trips.groupBy("src_year", "src_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            n(pickup.isNull()).alias("null_pickup"),
            n(picked < filed).alias("earlier"),
            n(picked > filed).alias("later"),
        )
        .withColumn("strays", F.col("null_pickup") + F.col("earlier") + F.col("later"))
    )
