"""Keep the lake in step with what a source offers.

Listings arrive as a stream: each names the file of one dataset's month.  A listing's
file becomes the whole month, also where a batch job stored that month before.  Of
several listings of a month the one published last holds, whatever order they come in.

The rows of a month carry the listing they came from, so the lake itself says what it
holds: there is no second record that a stop between two writes could leave behind.  A
listing replaces its month unless the lake holds a later one.  Repeating a batch after
a failure writes the same months again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.coverage import current_listings
from tripflow.sources.datasets import DATASETS
from tripflow.sources.ingest import LISTING_COLUMNS, ingest_listed_files
from tripflow.sources.lake import dataset_root, list_months, read_month_columns

LISTING_SCHEMA = (
    "file_id bigint, dataset string, year int, month int, file_format string, url string, published_at timestamp_ntz"
)


def held_listings(spark: SparkSession, root: str, months: list[tuple[int, int]]) -> DataFrame:
    """Rows of each month of one dataset and the listing they came from, NULL if none is known."""
    rows = read_month_columns(spark, root, months, LISTING_COLUMNS)
    return rows.groupBy("src_year", "src_month").agg(
        F.max(F.struct("listing_published_at", "listing_id")).alias("listing"), F.count(F.lit(1)).alias("trips")
    )


class MonthSync:
    """``foreachBatch`` target that stores the files of new listings as their months."""

    def __init__(self, lake_root: str, source_root: str):
        self.lake_root, self.source_root = lake_root, source_root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = [row.asDict() for row in current_listings(batch).collect()]  # at most one per dataset and month
        for dataset in sorted({entry["dataset"] for entry in current}):
            root = dataset_root(self.lake_root, dataset)
            listed = {(e["year"], e["month"]): e | {"url": f"{self.source_root}/{e['url']}"} for e in current if e["dataset"] == dataset}
            stored = sorted(listed.keys() & set(list_months(spark, root)))
            for row in held_listings(spark, root, stored).collect() if stored else []:
                entry = listed[row.src_year, row.src_month]
                published = row.listing.listing_published_at
                if published and (published, row.listing.listing_id) > (entry["published_at"], entry["file_id"]):
                    del listed[row.src_year, row.src_month]
            ingest_listed_files(spark, listed.values(), self.lake_root, dataset, keep_listing=True)


def start_source_sync(
    spark: SparkSession, listings: str, source_root: str, lake_root: str, checkpoint: str, trigger=None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the Parquet files of listings that arrive in ``listings``.

    A listing's ``url`` is a path inside ``source_root``.  ``checkpoint`` keeps the
    progress; ``trigger`` goes to ``DataStreamWriter.trigger`` and defaults to working
    off what has arrived.  A file without rows leaves its month as it was.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(listings).writeStream.foreachBatch(MonthSync(lake_root, source_root))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def lake_contents(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every month of every dataset in the lake: its rows, and the listing whose file it holds."""
    report = spark.createDataFrame([], "dataset string, year int, month int, file_id bigint, trips bigint")
    for dataset in DATASETS:
        root = dataset_root(lake_root, dataset)
        months = list_months(spark, root)
        if months:
            held = held_listings(spark, root, months)
            report = report.union(held.select(F.lit(dataset), "src_year", "src_month", "listing.listing_id", "trips"))
    return report
