"""Approximate distinct counts, quantiles and heavy hitters per month or zone.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind ``percentile_approx``; both are mergeable, so Spark builds one sketch
per task and group and merges them after the shuffle -- a zone holding a
third of all trips costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.money import tip_ratio
from tripflow.operators import rollup
from tripflow.sources.datasets import YELLOW

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _pickup_month(trips: DataFrame):
    pickup = rollup.pickup_time(trips, YELLOW)
    return F.year(pickup).alias("year"), F.month(pickup).alias("month")


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Approximate distinct routes (both zones known) and pickup zones per month
    of non-stray trips."""
    route = F.when(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
        F.struct("PULocationID", "DOLocationID"),
    )
    return rollup.non_stray(trips, YELLOW).groupBy(*_pickup_month(trips)).agg(
        F.approx_count_distinct(route, DISTINCT_RSD).alias("routes"),
        F.approx_count_distinct("PULocationID", DISTINCT_RSD).alias("zones"),
    )


def tip_ratio_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of per-trip tip ratio per month."""
    rows = rollup.non_stray(trips, YELLOW).filter(
        F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0)
    )
    pickup = F.col(YELLOW.pickup)
    ratio = tip_ratio(F.col("tip_amount"), F.col("fare_amount"))
    q = F.percentile_approx(ratio, [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy(F.year(pickup).alias("year"), F.month(pickup).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("year", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def distance_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile trip distance per pickup zone."""
    rows = trips.filter(F.col("trip_distance").isNotNull())
    q = F.percentile_approx("trip_distance", [0.5, 0.95], QUANTILE_ACCURACY)
    return rows.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "PULocationID", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def heavy_pickup_zones(trips: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Pickup zones taking at least ``min_share`` of a month's non-stray trips.

    Counts per month and zone are combined map-side, so the shuffle carries
    at most one row per zone, month and task; the share window then spans
    one month's zones only.  The shares are exact, which meets any
    approximate bound.
    """
    rows = rollup.non_stray(trips, YELLOW).filter(F.col("PULocationID").isNotNull())
    counts = rows.groupBy(*_pickup_month(trips), "PULocationID").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", share).filter(F.col("share") >= min_share).select(
        "year", "month", "PULocationID", "share"
    )
