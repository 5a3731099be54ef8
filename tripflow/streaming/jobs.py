"""Streaming jobs: landing ingest, live rollup, dedupe, windowed and stray counts.

Each ``start_*`` function starts a query and returns it.  ``trigger`` is
passed to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``
to process what has arrived and stop, or ``{"processingTime": "1 minute"}``).
Progress and state live in ``checkpoint``; restarting with the same
checkpoint resumes where the last run stopped.  ``partitions`` sets the
number of state partitions of a stateful query on its first start (later
starts keep the number recorded in the checkpoint).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.calendar import month_index
from tripflow.operators import rollup
from tripflow.sources.datasets import ROLLUP_KEYS, YELLOW, YELLOW_RAW_SCHEMA
from tripflow.sources.lake import add_arrival, dataset_root, list_months, read_months
from tripflow.streaming.changelog import ChangelogSink, current
from tripflow.streaming.sources import event_time, trip_stream, wallclock

DEFAULT_TRIGGER = {"availableNow": True}


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a stateful query with ``n`` state partitions.

    A streaming query copies the session's settings when it starts and keeps
    its partition count in the checkpoint for good, so the setting only
    needs to hold while ``start`` runs; it is restored right after.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_landing_ingest(
    spark: SparkSession, landing: str, lake_root: str, checkpoint: str, trigger=None, max_files_per_trigger=None,
    partitions: int | None = None
) -> StreamingQuery:
    """Add arriving yellow files to the lake, beside what batch jobs stored there.

    A micro-batch writes its rows into its own ``arrival`` folder inside each file
    month, so a batch repeated after a failure replaces its own rows only, and every
    input row lands exactly once across stops and restarts.  Ingesting a month as a
    whole later replaces its arrivals too.  The query keeps no state;
    ``partitions`` is accepted so all starters share one signature.
    """
    rows = trip_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return (
        rows.writeStream.foreachBatch(LakeSink(dataset_root(lake_root, YELLOW.name)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


class LakeSink:
    """``foreachBatch`` target that adds trip rows to the file months of a lake table."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint; it tells streams into one lake apart.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_arrival(batch, self.root, f"{query}_{int(batch_id)}")


def read_landed(spark: SparkSession, lake_root: str) -> DataFrame:
    """All yellow rows in the lake, streamed or stored by batch jobs, with their file month."""
    root = dataset_root(lake_root, YELLOW.name)
    return read_months(spark, root, list_months(spark, root), schema=YELLOW_RAW_SCHEMA)


def _start_changelog(
    agg: DataFrame, out_root: str, checkpoint: str, trigger, partitions=None, keys=(), compact_every=None
) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(ChangelogSink(out_root, keys, compact_every))
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    with state_partitions(agg.sparkSession, partitions):
        return writer.start()


def start_hourly_routes(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, trigger=None, max_files_per_trigger=None,
    partitions: int | None = None, compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the published hourly route rollup current as files arrive.

    The aggregation keeps count and sums per group in the state store (no
    watermark: no row is dropped as late), and every batch logs the groups
    it changed.  State grows with the number of route-hours; on a cluster
    use the RocksDB state store provider.  ``compact_every`` folds the log
    into a snapshot every so many batches.
    """
    rows = trip_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return _start_changelog(
        rollup.published_rollup(rows, YELLOW), out_root, checkpoint, trigger, partitions, ROLLUP_KEYS, compact_every
    )


def read_hourly_routes(spark: SparkSession, out_root: str) -> DataFrame:
    """The live rollup as of the last committed batch."""
    return current(spark, out_root, ROLLUP_KEYS).select(
        *ROLLUP_KEYS, "qty", "avg_passenger_count", "avg_trip_distance", "avg_tip_perc"
    )


def start_dedupe(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, trigger=None, max_files_per_trigger=None,
    partitions: int | None = None
) -> StreamingQuery:
    """Pass each distinct trip row on once, however often it arrives.

    Seen rows are kept in the state store and survive restarts through the
    checkpoint; the file sink appends only first sightings.
    """
    rows = trip_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = (
        rows.dropDuplicates()
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    with state_partitions(spark, partitions):
        return writer.start(out_root)


def start_zone_windows(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, trigger=None, max_files_per_trigger=None,
    partitions: int | None = None,
    width: str = "15 minutes",
) -> StreamingQuery:
    """Pickups per zone in aligned windows of pickup time, without dropping
    late rows (no watermark; window counts are updated as rows arrive)."""
    rows = trip_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    counts = (
        rows.filter(F.col(YELLOW.pickup).isNotNull())
        .groupBy(F.window(YELLOW.pickup, width).alias("w"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PULocationID", "trips"
        )
    )
    return _start_changelog(counts, out_root, checkpoint, trigger, partitions)


def read_zone_windows(spark: SparkSession, out_root: str) -> DataFrame:
    return current(spark, out_root, ("window_start", "window_end", "PULocationID")).select(
        "window_start", "window_end", "PULocationID", "trips"
    )


def start_watermarked_windows(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, trigger=None, max_files_per_trigger=None,
    partitions: int | None = None,
    width: str = "1 hour", delay: str = "1 hour",
) -> StreamingQuery:
    """Hourly pickups per zone with an event-time watermark (latest pickup
    seen less ``delay``): a window is written once the watermark passes its
    end, and a row whose window ended before the previous micro-batch's
    watermark is dropped as too late.  State holds only windows still open.
    Pickups dated after their file month are wrong or filed early; they are left
    out, because one of them would close all windows up to its own time."""
    rows = trip_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    pickup = F.col(YELLOW.pickup)
    in_time = month_index(F.year(pickup), F.month(pickup)) <= month_index(F.col("src_year"), F.col("src_month"))
    counts = (
        rows.filter(in_time)
        .withColumn("event_time", event_time(F.col(YELLOW.pickup)))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", width).alias("w"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            wallclock(F.col("w.start")).alias("window_start"),
            wallclock(F.col("w.end")).alias("window_end"),
            "PULocationID",
            "trips",
        )
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    with state_partitions(spark, partitions):
        return writer.start(out_root)


def start_stray_counts(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, trigger=None, max_files_per_trigger=None,
    partitions: int | None = None
) -> StreamingQuery:
    """Running rows, NULL pickups and strays per file month."""
    rows = trip_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    pickup = F.col(YELLOW.pickup)
    stray = pickup.isNull() | (
        month_index(F.year(pickup), F.month(pickup)) != month_index(F.col("src_year"), F.col("src_month"))
    )
    counts = rows.groupBy("src_year", "src_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pickup.isNull(), 1)).alias("null_pickup"),
        F.count(F.when(stray, 1)).alias("strays"),
    )
    return _start_changelog(counts, out_root, checkpoint, trigger, partitions)


def read_stray_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return current(spark, out_root, ("src_year", "src_month")).select(
        "src_year", "src_month", "rows", "null_pickup", "strays"
    )
