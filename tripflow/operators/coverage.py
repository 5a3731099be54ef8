"""Which months exist where: the expected month series, the source listing,
the lake, and the scheduler's run log.

Months are compared as integer (year, month) pairs, never as text prefixes,
so month 1 never matches months 10 to 12.  The expected series is generated
with ``sequence`` from each dataset's first data month to the lagged run
month; it is bounded by the number of datasets times the months of history.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.calendar import lagged_month
from tripflow.sources.datasets import DATASETS, DatasetSpec

# Months between a scheduler run date and the data month it processes.
DEFAULT_LAG = 2


def lagged_periods(runs: DataFrame, date_col: str = "logical_date", lag: int = DEFAULT_LAG) -> DataFrame:
    """``runs`` with ``lag_year`` and ``lag_month``: the data month of each run."""
    lagged = lagged_month(F.col(date_col), lag)
    return runs.withColumns({"lag_year": F.year(lagged), "lag_month": F.month(lagged)})


def month_spine(
    spark: SparkSession, run_date: str, specs: Iterable[DatasetSpec] = DATASETS.values(), lag: int = DEFAULT_LAG
) -> DataFrame:
    """One row per dataset and calendar month from its first data month to the
    month ``lag`` months before ``run_date`` (dataset, year, month)."""
    firsts = spark.createDataFrame(
        [(s.name, s.first_month[0], s.first_month[1]) for s in specs],
        "dataset string, first_year int, first_month int",
    )
    first = F.make_date("first_year", "first_month", F.lit(1))
    last = lagged_month(F.lit(run_date), lag)
    months = F.explode(F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH")))
    return (
        firsts.select("dataset", first.alias("first"), months.alias("m"))
        .filter(F.col("m") <= last)
        .select("dataset", F.year("m").alias("year"), F.month("m").alias("month"))
    )


def lake_month_counts(tables: Mapping[str, Iterable[DataFrame]]) -> DataFrame:
    """Rows per dataset and file month over the lake's trip tables.

    ``tables`` maps a dataset name to the tables that hold its months (the
    text-era yellow table counts as yellow).  Only the period columns are
    read, and one aggregate over their union counts them all.
    """
    periods = None
    for name, dfs in tables.items():
        for df in dfs:
            part = df.select(
                F.lit(name).alias("dataset"), F.col("src_year").alias("year"), F.col("src_month").alias("month")
            )
            periods = part if periods is None else periods.unionByName(part)
    return periods.groupBy("dataset", "year", "month").agg(F.count(F.lit(1)).alias("rows"))


def period_coverage(spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Every expected month with its lake row count (0 if none) and ``present``."""
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("long"))
    return spine.join(counts, ["dataset", "year", "month"], "left").select(
        "dataset", "year", "month", rows.alias("rows"), (rows > 0).alias("present")
    )


def _latest(order: Column) -> Column:
    return F.max_by(F.struct("file_id", "file_format", "url", "published_at"), order)


# Name of the file a source publishes for one dataset month, month zero-padded,
# for example yellow_tripdata_2024-01.parquet.
PUBLISHED_FILE_PATTERN = r"([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})\.(parquet|csv)$"


def published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly files present in a source folder: dataset, year, month, format, path.

    Only the listing is read: the ``binaryFile`` scan is pruned to its
    ``path`` column, so no file content is loaded.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    name = F.regexp_extract("path", PUBLISHED_FILE_PATTERN, 0)
    return listed.filter(name != "").select(
        F.regexp_extract("path", PUBLISHED_FILE_PATTERN, 1).alias("dataset"),
        F.regexp_extract("path", PUBLISHED_FILE_PATTERN, 2).cast("int").alias("year"),
        F.regexp_extract("path", PUBLISHED_FILE_PATTERN, 3).cast("int").alias("month"),
        F.regexp_extract("path", PUBLISHED_FILE_PATTERN, 4).alias("file_format"),
        F.col("path"),
    )


def file_availability(spine: DataFrame, files: DataFrame) -> DataFrame:
    """Every expected month with the number of matching files at the source."""
    counts = files.groupBy("dataset", "year", "month").agg(F.count(F.lit(1)).alias("files"))
    n = F.coalesce(F.col("files"), F.lit(0).cast("long"))
    return spine.join(counts, ["dataset", "year", "month"], "left").select(
        "dataset", "year", "month", n.alias("files"), (n > 0).alias("available")
    )


def named_file_coverage(spine: DataFrame, template: str, names: DataFrame) -> DataFrame:
    """Every expected month with its file's ``address`` and whether ``names`` holds exactly that.

    ``template`` may use {dataset}, {year} and {month}, the month as two digits.
    """
    address = F.lit(template)
    for field, value in (("{dataset}", F.col("dataset")), ("{year}", F.col("year").cast("string")),
                         ("{month}", F.lpad(F.col("month").cast("string"), 2, "0"))):
        address = F.replace(address, F.lit(field), value)
    found = names.select("address").distinct().withColumn("available", F.lit(True))
    return spine.withColumn("address", address).join(found, "address", "left").select(
        "dataset", "year", "month", "address", F.coalesce("available", F.lit(False)).alias("available")
    )


def current_listings(source_files: DataFrame) -> DataFrame:
    """Per dataset and data month: the number of listings and the current one
    (latest ``published_at``, ties to the larger ``file_id``)."""
    return (
        source_files.groupBy("dataset", "year", "month")
        .agg(F.count(F.lit(1)).alias("listings"), _latest(F.struct("published_at", "file_id")).alias("cur"))
        .select("dataset", "year", "month", "listings", "cur.*")
    )


def source_coverage(spine: DataFrame, source_files: DataFrame) -> DataFrame:
    """Every expected month with its listing count, availability and current file."""
    listings = current_listings(source_files)
    n = F.coalesce(F.col("listings"), F.lit(0).cast("long"))
    return spine.join(listings, ["dataset", "year", "month"], "left").select(
        "dataset", "year", "month", n.alias("listings"), (n > 0).alias("available"), "file_id"
    )


def pending_source_months(spine: DataFrame, source_files: DataFrame, lake_months: DataFrame) -> DataFrame:
    """Expected months that the source lists and the lake lacks, with the
    listing to fetch (dataset, year, month, file_id, file_format, url)."""
    listed = current_listings(source_files)
    return (
        spine.join(listed, ["dataset", "year", "month"], "inner")
        .join(lake_months.select("dataset", "year", "month"), ["dataset", "year", "month"], "left_anti")
        .select("dataset", "year", "month", "file_id", "file_format", "url")
    )


def done_months(job_runs: DataFrame, job: str) -> DataFrame:
    """Data months with at least one successful try of ``job`` (year, month)."""
    return (
        job_runs.filter((F.col("job") == job) & (F.col("state") == "success"))
        .select(F.col("data_year").alias("year"), F.col("data_month").alias("month"))
        .distinct()
    )


def pending_rollup_months(lake_counts: DataFrame, job_runs: DataFrame, job: str = "aggregate_yellow") -> DataFrame:
    """Lake months (year, month, rows) without a successful run of ``job``."""
    return lake_counts.join(done_months(job_runs, job), ["year", "month"], "left_anti").select("year", "month", "rows")


def unfinished_runs(job_runs: DataFrame) -> DataFrame:
    """Scheduled runs whose latest try (highest try number, ties to the larger
    run id) did not succeed, including runs left ``running`` after a stop."""
    last = F.max_by(
        F.struct("dataset", "data_year", "data_month", "state"), F.struct("try_number", "run_id")
    )
    return (
        job_runs.groupBy("job", "logical_date")
        .agg(last.alias("last"), F.count(F.lit(1)).alias("tries"))
        .filter(~F.col("last.state").eqNullSafe(F.lit("success")))
        .select(
            "job", "last.dataset", "logical_date", "last.data_year", "last.data_month",
            F.col("last.state").alias("last_state"), "tries",
        )
    )


def changed_listings(source_files: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Current listings published after their month's last successful ingest,
    with the file to fetch again (url, file_format) and the ingest time.

    The ingest time of a dataset month is the latest ``ended_at`` of a
    successful try of ``download_<dataset>`` for it.
    """
    ingested = (
        job_runs.filter(F.col("job").startswith("download_") & (F.col("state") == "success"))
        .groupBy(
            F.substring(F.col("job"), len("download_") + 1, 64).alias("dataset"),
            F.col("data_year").alias("year"),
            F.col("data_month").alias("month"),
        )
        .agg(F.max("ended_at").alias("ingested_at"))
    )
    return (
        current_listings(source_files)
        .join(ingested, ["dataset", "year", "month"], "inner")
        .filter(F.col("published_at") > F.col("ingested_at"))
    )


def changed_since_ingest(source_files: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Months whose current listing was published after their last successful ingest."""
    return changed_listings(source_files, job_runs).select(
        "dataset", "year", "month", "file_id", "published_at", "ingested_at"
    )


# Columns of a pending listing: the file to fetch for each missing month.
PENDING_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)
