"""Streaming jobs keep exactly-once results across stops and restarts."""

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tripflow.operators import rollup
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.datasets import YELLOW
from tripflow.streaming import jobs


def _land(spark, sf, landing, months):
    trips = spark.read.parquet(f"{sf}/yellow_trips.parquet")
    for y, m in months:
        trips.filter((F.col("src_year") == y) & (F.col("src_month") == m)).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, start, sf, out, arrivals):
    landing, checkpoint = fresh_dir(spark, "landing"), fresh_dir(spark, "checkpoint")
    for months in arrivals:
        _land(spark, sf, landing, months)
        q = start(spark, landing, out, checkpoint, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None
        # A restart with nothing new must change nothing.
        q = start(spark, landing, out, checkpoint)
        q.awaitTermination()


ARRIVALS = [[(2023, 10), (2023, 11)], [(2023, 12)], [(2024, 1), (2024, 2), (2024, 3)]]


def test_landing_ingest_is_exactly_once(spark, sf001):
    lake = fresh_dir(spark, "lake")
    _run(spark, jobs.start_landing_ingest, sf001, lake, ARRIVALS)
    got = jobs.read_landed(spark, lake)
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    assert got.count() == trips.count()
    assert got.exceptAll(trips.select(*got.columns)).count() == 0


def test_live_rollup_equals_batch_rollup(spark, sf001):
    out = fresh_dir(spark, "rollup-log")
    _run(spark, jobs.start_hourly_routes, sf001, out, ARRIVALS)
    batch = rollup.published_rollup(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), YELLOW)
    assert_same_rows(jobs.read_hourly_routes(spark, out).toPandas(), batch.toPandas())


def test_stream_dedupe_passes_each_row_once(spark, sf001):
    out = fresh_dir(spark, "distinct")
    _run(spark, jobs.start_dedupe, sf001, out, ARRIVALS + [[(2024, 3)]])
    got = spark.read.parquet(out)
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    assert got.count() == trips.distinct().count()
    assert got.exceptAll(trips.distinct().select(*got.columns)).count() == 0


def test_compacted_changelog_reads_the_same(spark, sf001):
    from tripflow.streaming import changelog

    out = fresh_dir(spark, "rollup-log")
    landing, checkpoint = fresh_dir(spark, "landing"), fresh_dir(spark, "checkpoint")
    _land(spark, sf001, landing, [(2023, 10), (2023, 11)])
    jobs.start_hourly_routes(spark, landing, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    before = jobs.read_hourly_routes(spark, out).toPandas()
    through = changelog.compact(spark, out, jobs.ROLLUP_KEYS)
    assert through is not None
    assert_same_rows(jobs.read_hourly_routes(spark, out).toPandas(), before)
    _land(spark, sf001, landing, [(2023, 12)])
    jobs.start_hourly_routes(spark, landing, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter(
        (F.col("src_year") == 2023) & F.col("src_month").isin(10, 11, 12))
    assert_same_rows(jobs.read_hourly_routes(spark, out).toPandas(), rollup.published_rollup(trips, YELLOW).toPandas())


def test_live_rollup_compacts_itself(spark, sf001):
    from tripflow.sources.lake import list_names

    out = fresh_dir(spark, "rollup-log")
    landing, checkpoint = fresh_dir(spark, "landing"), fresh_dir(spark, "checkpoint")
    _land(spark, sf001, landing, [m for arrival in ARRIVALS for m in arrival])
    q = jobs.start_hourly_routes(spark, landing, out, checkpoint, max_files_per_trigger=1, compact_every=2)
    q.awaitTermination()
    assert [n for n in list_names(spark, f"{out}/snapshots") if n.startswith("through=")]
    batch = rollup.published_rollup(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), YELLOW)
    assert_same_rows(jobs.read_hourly_routes(spark, out).toPandas(), batch.toPandas())


def test_watermark_drops_rows_that_arrive_too_late(spark):
    import datetime as dt

    from tripflow.sources.datasets import YELLOW_RAW_SCHEMA

    def trip(ts):
        values = {f.name: None for f in YELLOW_RAW_SCHEMA.fields}
        values.update(tpep_pickup_datetime=ts, PULocationID=1, src_year=2024, src_month=1)
        return tuple(values[f.name] for f in YELLOW_RAW_SCHEMA.fields)

    # Made-up arrivals, one file per micro-batch.  The watermark is the latest
    # pickup seen less one hour; Spark drops a row whose window ended before
    # the watermark of the previous batch, so the 10:10 pickup in the fourth
    # file (previous watermark 11:30) is too late.
    arrivals = [
        [dt.datetime(2024, 1, 5, 10, 5), dt.datetime(2024, 1, 5, 10, 20)],
        [dt.datetime(2024, 1, 5, 12, 30)],
        [dt.datetime(2024, 1, 5, 14, 40)],
        [dt.datetime(2024, 1, 5, 10, 10), dt.datetime(2024, 1, 5, 16, 0)],
    ]
    landing, checkpoint, out = fresh_dir(spark, "landing"), fresh_dir(spark, "checkpoint"), fresh_dir(spark, "windows")
    for rows in arrivals:
        spark.createDataFrame([trip(t) for t in rows], YELLOW_RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    query = jobs.start_watermarked_windows(spark, landing, out, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    got = {(r.window_start, r.trips) for r in spark.read.parquet(out).collect()}
    day = dt.datetime(2024, 1, 5)
    assert got == {(day.replace(hour=10), 2), (day.replace(hour=12), 1), (day.replace(hour=14), 1)}
    dropped = sum(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"])
    assert dropped == 1


def test_landing_ingest_shares_the_lake_with_batch_jobs(spark, sf001):
    from tripflow.sources.ingest import ingest_month
    from tripflow.sources.lake import read_months

    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter("src_year = 2024")
    january, february = trips.filter("src_month = 1"), trips.filter("src_month = 2")
    lake, landing, checkpoint = fresh_dir(spark, "lake"), fresh_dir(spark, "landing"), fresh_dir(spark, "checkpoint")
    ingest_month(january, lake, "yellow", 2024, 1)
    _land(spark, sf001, landing, [(2024, 1), (2024, 2)])
    jobs.start_landing_ingest(spark, landing, lake, checkpoint).awaitTermination()
    # The stored month stays, and the arrival adds to it.
    assert_same_rows(jobs.read_landed(spark, lake).toPandas(), trips.filter("src_month < 3").union(january).toPandas())
    assert read_months(spark, f"{lake}/yellow", [(2024, 1)]).count() == 2 * january.count()
    # Ingesting a streamed month as a whole replaces what had arrived.
    ingest_month(january, lake, "yellow", 2024, 1)
    ingest_month(february, lake, "yellow", 2024, 2)
    assert_same_rows(jobs.read_landed(spark, lake).toPandas(), trips.filter("src_month < 3").toPandas())


def test_repeated_arrival_adds_nothing_and_other_streams_stay(spark, sf001):
    from tripflow.sources.lake import add_arrival, list_names

    march = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter("src_year = 2024 AND src_month = 3")
    lake = fresh_dir(spark, "lake")
    for arrival in ("a_0", "a_0", "b_0"):
        add_arrival(march, f"{lake}/yellow", arrival)
    assert jobs.read_landed(spark, lake).count() == 2 * march.count()
    landing = fresh_dir(spark, "landing")
    _land(spark, sf001, landing, [(2024, 3)])
    jobs.start_landing_ingest(spark, landing, lake, fresh_dir(spark, "checkpoint")).awaitTermination()
    arrivals = [n for n in list_names(spark, f"{lake}/yellow/year=2024/month=3") if n.startswith("arrival=")]
    assert len(arrivals) == 3 and not any("None" in n for n in arrivals)


def test_readers_skip_a_batch_whose_write_did_not_finish(spark):
    from tripflow.streaming.changelog import ChangelogSink, compact, current

    out = fresh_dir(spark, "log")
    sink = ChangelogSink(out)
    sink(spark.createDataFrame([(1, 10)], "k int, v int"), 0)
    # A made-up batch as a stopped writer leaves it: files, but no marker.
    spark.createDataFrame([(1, 99)], "k int, v int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/log/batch_id=1")
    assert [tuple(r) for r in current(spark, out, ["k"]).collect()] == [(1, 10)]
    assert compact(spark, out, ["k"]) == 0
