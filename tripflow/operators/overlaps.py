"""Trips that overlap in time: how many are under way at once, and which could share a cab.

Both follow trips in order of time.  Trips are first counted per instant, then
within each hour, and only the hours' results are put in one order, so a window
holds the instants of an hour or the hours of a history, never a dataset's trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.calendar import hour_start
from tripflow.operators import rollup
from tripflow.operators.quality import dedupe
from tripflow.sources.datasets import YELLOW, DatasetSpec, spec


def _changes(trips: DataFrame, ds: DatasetSpec) -> DataFrame:
    """One row more under way at each pickup, one less at each drop-off, and the midnight before, where a day's count begins."""
    kept = rollup.non_stray(trips, ds)
    times = kept.select(rollup.pickup_time(kept, ds).alias("pickup"), rollup.dropoff_time(kept, ds).alias("dropoff"))
    pickup = F.col("pickup")
    events = [(pickup, 1, 1), (F.col("dropoff"), -1, 0), (pickup.cast("date").cast("timestamp_ntz"), 0, 0)]
    return times.where("dropoff > pickup").select(
        F.lit(ds.name).alias("dataset"),
        F.inline(F.array(*(
            F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(begun).alias("begun")) for at, change, begun in events
        ))),
    )


def peak_under_way(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The most trips under way at once, and since when, per dataset and date on which a trip begins.

    A trip is under way from its pickup until just before its drop-off, over midnight
    too.  Strays, and trips whose drop-off is missing or not after the pickup, don't
    count; repeated rows count each time.  Of equal peaks the first is given.
    """
    changes = reduce(DataFrame.union, [_changes(trips, spec(name)) for name, trips in tables.items()])
    instants = changes.groupBy("dataset", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    in_hour = Window.partitionBy("dataset", "hour").orderBy("at")
    hours = (
        instants.withColumn("hour", hour_start(F.col("at")))
        .withColumn("gained", F.sum("change").over(in_hour))
        .groupBy("dataset", "hour")
        .agg(F.min(F.struct(-F.col("gained"), "at")).alias("top"), F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    )
    before = F.sum("change").over(Window.partitionBy("dataset").orderBy("hour")) - F.col("change")
    peak = F.struct((F.col("top.col1") - before).alias("fewer"), F.col("top.at").alias("at"))
    return (
        hours.select("dataset", F.to_date("hour").alias("date"), peak.alias("peak"), "begun")
        .groupBy("dataset", "date")
        .agg(F.min("peak").alias("peak"), F.sum("begun").alias("begun"))
        .where("begun > 0")
        .select("dataset", "date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
    )


ROUTE_MONTH = ("year", "month", "PULocationID", "DOLocationID")


def _chained(rows: DataFrame, within: Sequence[str], wait: dt.timedelta) -> DataFrame:
    """Join rows (``first``, ``last``, ``trips``) of each group that follow one another within ``wait``."""
    in_order = Window.partitionBy(*within).orderBy("first")
    apart = F.col("first") - F.lag("last").over(in_order) > F.lit(wait)
    return (
        rows.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("_chain", F.sum("_apart").over(in_order))
        .groupBy(*within, "_chain")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
        .drop("_chain")
    )


def shareable_pairs(trips: DataFrame, wait: dt.timedelta = dt.timedelta(minutes=5), ds: DatasetSpec = YELLOW) -> DataFrame:
    """Trips per route and pickup month, and the most pairs that could have shared a cab.

    Two trips of a route can share if their pickups are at most ``wait`` apart; no trip
    is in two pairs.  In a chain of trips that each follow the last within ``wait``,
    neighbours pair up and at most one trip is left, which no other pairing betters.
    Strays and trips without a zone don't count; equal rows are one trip.
    """
    kept = dedupe(rollup.non_stray(trips, ds))
    pickup = rollup.pickup_time(kept, ds)
    route = {
        "year": F.year(pickup), "month": F.month(pickup),
        "PULocationID": F.col(ds.pickup_zone).try_cast("int"), "DOLocationID": F.col(ds.dropoff_zone).try_cast("int"),
    }
    instants = (
        kept.select(*(value.alias(name) for name, value in route.items()), pickup.alias("first"))
        .dropna()
        .groupBy(*ROUTE_MONTH, "first")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumns({"last": F.col("first"), "hour": hour_start(F.col("first"))})
    )
    chains = _chained(_chained(instants, [*ROUTE_MONTH, "hour"], wait), ROUTE_MONTH, wait)
    return chains.groupBy(*ROUTE_MONTH).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs")
    )
