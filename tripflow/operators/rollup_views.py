"""Coarser views of the published hourly route rollup.

Only ``qty`` can be summed to a coarser grain (each average has its own
denominator), so these views carry trip counts and row counts, never
re-averaged means.  Every view is one aggregate over the rollup; where a
window is used its partitions are bounded by the number of zones or routes
of one month, not by the number of trips.

Views that only sum ``qty`` also take :func:`tripflow.operators.rollup.trip_counts`,
which saves the rollup's own shuffle when no rollup table exists yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.calendar import month_index, wallclock_literal
from tripflow.operators import rollup
from tripflow.sources.datasets import YELLOW, DatasetSpec


def zone_hourly_demand(rollup: DataFrame) -> DataFrame:
    """Trips per pickup zone and calendar hour, summed over drop-off zones."""
    return rollup.groupBy("year", "month", "day", "hour", "PULocationID").agg(F.sum("qty").alias("trips"))


def daily_route_totals(rollup: DataFrame) -> DataFrame:
    """Trips and active hours per route and pickup date."""
    return rollup.groupBy("year", "month", "day", "PULocationID", "DOLocationID").agg(
        F.sum("qty").alias("trips"), F.count(F.lit(1)).alias("active_hours")
    )


def monthly_zone_totals(rollup: DataFrame) -> DataFrame:
    """Trips, route-hours and distinct drop-off zones per pickup zone and month."""
    return rollup.groupBy("year", "month", "PULocationID").agg(
        F.sum("qty").alias("trips"),
        F.count(F.lit(1)).alias("route_hours"),
        F.countDistinct("DOLocationID").alias("routes"),
    )


def top_routes(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes of each month; ties by smaller pickup, then
    drop-off zone.  A month has at most zones x zones routes, which bounds
    each window partition."""
    routes = (
        rollup.filter(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("year", "month", "PULocationID", "DOLocationID")
        .agg(F.sum("qty").alias("trips"))
    )
    w = Window.partitionBy("year", "month").orderBy(
        F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()
    )
    return (
        routes.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", "PULocationID", "DOLocationID", "trips")
    )


def peak_hour_per_zone(rollup: DataFrame) -> DataFrame:
    """Per pickup zone, the hour of day with most trips (ties to the smaller hour)."""
    by_hour = (
        rollup.filter(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", "hour")
        .agg(F.sum("qty").alias("trips"))
    )
    best = F.max_by(F.struct("hour", "trips"), F.struct(F.col("trips"), -F.col("hour")))
    return (
        by_hour.groupBy("PULocationID")
        .agg(best.alias("peak"), F.sum("trips").alias("total_trips"))
        .select(
            "PULocationID",
            F.col("peak.hour").alias("peak_hour"),
            F.col("peak.trips").alias("peak_trips"),
            "total_trips",
        )
    )


def covered_weekdays(file_months: DataFrame) -> DataFrame:
    """How many calendar dates of the given file months fall on each weekday.

    ``file_months`` has ``src_year``, ``src_month``; the result has one row
    per weekday (``dow``, ``days``).
    """
    first = F.make_date(F.col("src_year"), F.col("src_month"), F.lit(1))
    return (
        file_months.select("src_year", "src_month")
        .distinct()
        .select(F.explode(F.sequence(first, F.date_sub(F.add_months(first, 1), 1))).alias("d"))
        .groupBy(F.dayofweek("d").alias("dow"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def weekday_hour_profile(rollup: DataFrame, file_months: DataFrame) -> DataFrame:
    """Mean trips per zone, weekday and hour, where days without trips count as zero."""
    days = covered_weekdays(file_months)
    sums = (
        rollup.filter(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", "dow", "hour")
        .agg(F.sum("qty").alias("trips"))
    )
    return (
        sums.join(F.broadcast(days), "dow", "left")
        .select("PULocationID", "dow", "hour", "trips", "days", (F.col("trips") / F.col("days")).alias("mean_trips"))
    )


def hourly_zero_fill(rollup: DataFrame, first_hour, last_hour) -> DataFrame:
    """A complete hourly series per pickup zone from ``first_hour`` to
    ``last_hour`` (inclusive hour starts), with 0 where the rollup has no row.

    Trips are first summed per zone and hour.  One row of each zone then brings
    the whole series with zero trips along, and a last sum adds them up, so the
    trips are read once and nothing is joined.  A window partition holds at most
    the hours of the history.
    """
    first, last = wallclock_literal(first_hour), wallclock_literal(last_hour)
    hour_start = F.make_timestamp_ntz("year", "month", "day", "hour", F.lit(0), F.lit(0))
    known = rollup.filter(F.col("PULocationID").isNotNull())
    sums = known.groupBy(hour_start.alias("hour_start"), "PULocationID").agg(F.sum("qty").alias("trips"))
    own = F.array(F.struct("hour_start", "trips"))
    zeros = F.transform(
        F.sequence(first, last, F.expr("INTERVAL 1 HOUR")),
        lambda hour: F.struct(hour.alias("hour_start"), F.lit(0).cast("long").alias("trips")),
    )
    nth = F.row_number().over(Window.partitionBy("PULocationID").orderBy("hour_start"))
    return (
        sums.withColumn("_nth", nth)
        .select("PULocationID", F.inline(F.when(F.col("_nth") == 1, F.concat(own, zeros)).otherwise(own)))
        .filter(F.col("hour_start").between(first, last))
        .groupBy("hour_start", "PULocationID")
        .agg(F.sum("trips").alias("trips"))
    )


def zone_share_of_month(rollup: DataFrame) -> DataFrame:
    """Each pickup zone's share of its month's trips; a month window holds one
    row per zone only."""
    zones = rollup.groupBy("year", "month", "PULocationID").agg(F.sum("qty").alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return zones.select(
        "year", "month", "PULocationID", "trips",
        month_total.alias("month_trips"),
        F.try_divide(F.col("trips"), month_total).alias("share"),
    )


def zone_month_over_month(rollup: DataFrame) -> DataFrame:
    """Trips per zone and month next to the same zone's trips a calendar month earlier.

    ``prev_trips`` is 0 when the zone had no trips in a month that other
    zones had, and NULL when no zone had that month.  The previous month is
    found with ``lag`` over each zone's months (a window bounded by the
    months of history); which months exist at all is a small per-month
    aggregate of the same zone totals, broadcast to the join; it sums their trips
    too, so both sides share one shuffle of the trips.
    """
    monthly = (
        rollup.filter(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", "year", "month")
        .agg(F.sum("qty").alias("trips"))
        .withColumn("idx", month_index(F.col("year"), F.col("month")))
    )
    by_zone = Window.partitionBy("PULocationID").orderBy("idx")
    lagged = monthly.withColumns(
        {"_prev_idx": F.lag("idx").over(by_zone), "_prev_trips": F.lag("trips").over(by_zone)}
    )
    months = monthly.groupBy((F.col("idx") + 1).alias("idx")).agg(F.sum("trips").alias("_all_trips"))
    joined = lagged.join(F.broadcast(months), "idx", "left")
    prev_trips = F.when(F.col("_prev_idx") == F.col("idx") - 1, F.col("_prev_trips")).when(
        F.col("_all_trips").isNotNull(), F.lit(0).cast("long")
    )
    return joined.select(
        "PULocationID", "year", "month", "trips",
        prev_trips.alias("prev_trips"),
        (F.col("trips") - prev_trips).alias("change"),
    )


def reconcile(raw: DataFrame, rollup_table: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Per file month of ``raw``: trips counted raw next to trips summed from
    the published rollup.

    ``raw_qty`` counts non-stray rows with a drop-off, ``rollup_qty`` sums
    ``qty`` over the rollup rows of that month, and ``matches`` is true when
    the publication is complete and holds no strays.
    """
    published = rollup.is_published(raw, spec)
    counts = raw.groupBy("src_year", "src_month").agg(
        F.count(F.when(published & rollup.dropoff_time(raw, spec).isNotNull(), 1)).alias("raw_qty"),
        F.count(F.when(~published, 1)).alias("strays"),
    )
    sums = rollup_table.groupBy(F.col("year").alias("src_year"), F.col("month").alias("src_month")).agg(
        F.sum("qty").alias("rollup_qty")
    )
    rollup_qty = F.coalesce("rollup_qty", F.lit(0).cast("long"))
    return counts.join(sums, ["src_year", "src_month"], "left").select(
        "src_year", "src_month", "raw_qty", rollup_qty.alias("rollup_qty"), "strays",
        (F.col("raw_qty") == rollup_qty).alias("matches"),
    )
