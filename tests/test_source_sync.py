"""The lake follows a stream of listings, in any order of arrival."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.plans.rollup_jobs import run_monthly_rollup
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.ingest import ingest_listed_files, ingest_month
from tripflow.sources.lake import read_history, read_months
from tripflow.streaming.source_sync import lake_contents, start_source_sync

# Made-up listings: yellow January is published three times, the last two at the same moment.
LISTINGS = [
    (1, "yellow", 2024, 1, "parquet", "first", dt.datetime(2024, 2, 10)),
    (2, "yellow", 2024, 1, "parquet", "second", dt.datetime(2024, 3, 1, 12)),
    (3, "yellow", 2024, 1, "parquet", "third", dt.datetime(2024, 3, 1, 12)),
    (4, "green", 2024, 2, "parquet", "green", dt.datetime(2024, 3, 20)),
]
SCHEMA = "file_id bigint, dataset string, year int, month int, file_format string, url string, published_at timestamp_ntz"


@pytest.fixture(scope="module")
def source(spark, sf001, tmp_path_factory):
    """A folder of published files with 10, 20, 30 and 7 rows."""
    folder = tmp_path_factory.mktemp("source")
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet").where("src_year = 2024 AND src_month = 1").drop("src_year", "src_month")
    for name, rows in (("first", 10), ("second", 20), ("third", 30)):
        yellow.limit(rows).write.parquet(str(folder / name))
    green = spark.read.parquet(f"{sf001}/green_trips.parquet").drop("src_year", "src_month")
    green.limit(7).write.parquet(str(folder / "green"))
    return str(folder)


@pytest.fixture
def lake(spark, sf001):
    """A lake in which batch jobs stored two yellow months."""
    root = fresh_dir(spark, "lake")
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").drop("src_year", "src_month").limit(40)
    for month in (1, 3):
        ingest_month(trips, root, "yellow", 2024, month)
    return root


def _sync(spark, source, lake, arrivals, **options):
    listings, checkpoint = fresh_dir(spark, "listings"), fresh_dir(spark, "checkpoint")
    for arrival in arrivals:
        spark.createDataFrame([LISTINGS[i - 1] for i in arrival], SCHEMA).coalesce(1).write.mode("append").parquet(listings)
        query = start_source_sync(spark, listings, source, lake, checkpoint, **options)
        query.awaitTermination()
        assert query.exception() is None


@pytest.mark.parametrize("arrivals", [[[1, 2, 3, 4]], [[3], [2, 4], [1]], [[4, 1], [3, 3], [2], [3]]])
def test_latest_listing_holds_in_any_order(spark, source, lake, arrivals):
    _sync(spark, source, lake, arrivals, max_files_per_trigger=1)
    got = {(r.dataset, r.year, r.month, r.file_id, r.trips) for r in lake_contents(spark, lake).collect()}
    assert got == {("yellow", 2024, 1, 3, 30), ("yellow", 2024, 3, None, 40), ("green", 2024, 2, 4, 7)}


def test_synced_months_serve_batch_jobs(spark, source, lake):
    _sync(spark, source, lake, [[1]])
    out = fresh_dir(spark, "rollup")
    run_monthly_rollup(spark, lake, out, [(2024, 1), (2024, 3)])
    january = spark.read.parquet(f"{source}/first").where("year(tpep_pickup_datetime) = 2024 AND month(tpep_pickup_datetime) = 1")
    qty = read_history(spark, out).where("month = 1").agg(F.sum("qty")).first()[0]
    assert qty == january.where("tpep_dropoff_datetime IS NOT NULL").count()
    # A batch job that stores the month again takes it over; a later listing replaces that in turn.
    ingest_month(spark.read.parquet(f"{source}/second"), lake, "yellow", 2024, 1)
    assert {(r.month, r.file_id, r.trips) for r in lake_contents(spark, lake).collect()} == {(1, None, 20), (3, None, 40)}
    _sync(spark, source, lake, [[3]])
    assert {(r.month, r.file_id, r.trips) for r in lake_contents(spark, lake).collect()} == {(1, 3, 30), (3, None, 40)}


def test_batch_repeated_after_a_failure_finishes_its_months(spark, source, lake):
    """A listing that the lake already names is stored again, as its first write may have been cut short."""
    _sync(spark, source, lake, [[3]])
    ingest_listed_files(
        spark, [{"year": 2024, "month": 1, "file_format": "parquet", "url": f"{source}/first", "file_id": 3, "published_at": LISTINGS[2][6]}],
        lake, "yellow", keep_listing=True,
    )  # stands for a month of which only a part was written
    _sync(spark, source, lake, [[3]])
    assert read_months(spark, f"{lake}/yellow", [(2024, 1)]).count() == 30
