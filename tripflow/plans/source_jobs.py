"""Jobs on the monthly files a source offers: what is there, what is new, what changed.

A listing names one file per row (dataset, year, month, file_id, file_format, url,
published_at); ``url`` is the file's path inside the source folder.  Of several listings
of a month, the one published last is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import coverage
from tripflow.operators.quality import copy_count_changes
from tripflow.plans.bookkeeping import DEFAULT_RUN_DATE, EXPECTED_MONTHS_SQL, LAKE_COUNTS_SQL, lake_tables
from tripflow.plans.rollup_jobs import PUBLISHED_ROLLUP_SQL, file_months, publish_months, run_monthly_rollup
from tripflow.plans.workspace import fresh_dir
from tripflow.sources.datasets import DATASETS
from tripflow.sources.ingest import ingest_listed_files, read_source_file
from tripflow.sources.lake import dataset_root, list_names, read_history, read_months
from tripflow.sources.tables import table

FILE_NAME_TEMPLATE = "{dataset}_tripdata_{year}_{month}.parquet"


def source_folder_coverage(
    spark: SparkSession, folder: str, template: str = FILE_NAME_TEMPLATE, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Every expected month of every dataset with the name its file has in the source
    folder and whether that file is there.  Only the folder's listing is read."""
    names = spark.createDataFrame([(n,) for n in list_names(spark, folder)], "address string")
    return coverage.named_file_coverage(coverage.month_spine(spark, run_date), template, names)


def _offered(spark: SparkSession, folder: str) -> DataFrame:
    """The current listings of the files offered in ``folder``, with full paths."""
    listed = coverage.current_listings(table(spark, folder, "offered_files"))
    return listed.withColumn("url", F.concat(F.lit(f"{folder.rstrip('/')}/"), "url"))


def ingest_listed_months(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Store every offered month that the trip tables lack in the lake, one job per
    dataset, and report the rows stored (dataset, year, month, file_id, trips)."""
    period = ["dataset", "year", "month"]
    held = coverage.lake_month_counts(lake_tables(spark, tables_dir))
    expected = coverage.month_spine(spark, run_date)
    pending = _offered(spark, tables_dir).join(expected, period, "left_semi").join(held, period, "left_anti")
    entries = [r.asDict() for r in pending.collect()]  # at most one per dataset and month
    lake = fresh_dir(spark, "lake")
    report = spark.createDataFrame([], "dataset string, year int, month int, file_id bigint, trips bigint")
    for name in DATASETS:
        files = [e for e in entries if e["dataset"] == name]
        if not files:
            continue
        months = ingest_listed_files(spark, files, lake, name)
        stored = read_months(spark, dataset_root(lake, name), months).groupBy("src_year", "src_month").count()
        taken = spark.createDataFrame([(e["year"], e["month"], e["file_id"]) for e in files], "src_year int, src_month int, file_id bigint")
        report = report.union(
            taken.join(stored, ["src_year", "src_month"]).select(F.lit(name), "src_year", "src_month", "file_id", "count")
        )
    return report


INGEST_LISTED_MONTHS_SQL = f"""
WITH {EXPECTED_MONTHS_SQL}, {LAKE_COUNTS_SQL},
current AS (
  SELECT * FROM offered_files
  QUALIFY row_number() OVER (PARTITION BY dataset, year, month ORDER BY published_at DESC, file_id DESC) = 1),
files(url, trips) AS (
  SELECT 'yellow_tripdata_2023_08.parquet', count(*) FROM yellow_tripdata_2023_08
  UNION ALL SELECT 'yellow_tripdata_2023_09.parquet', count(*) FROM yellow_tripdata_2023_09
  UNION ALL SELECT 'yellow_tripdata_2023_09_v2.parquet', count(*) FROM yellow_tripdata_2023_09_v2
  UNION ALL SELECT 'green_tripdata_2023_09.parquet', count(*) FROM green_tripdata_2023_09
  UNION ALL SELECT 'green_tripdata_2023_10.parquet', count(*) FROM green_tripdata_2023_10
  UNION ALL SELECT 'fhv_tripdata_2023_09.parquet', count(*) FROM fhv_tripdata_2023_09
  UNION ALL SELECT 'fhvhv_tripdata_2023_09.parquet', count(*) FROM fhvhv_tripdata_2023_09)
SELECT dataset, year, month, file_id, trips
FROM current JOIN files USING (url) SEMI JOIN spine USING (dataset, year, month) ANTI JOIN lake USING (dataset, year, month)
"""


def catch_up_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest yellow's offered months that the lake lacks and publish their rollup
    beside the months already published, which stay as they are."""
    trips = table(spark, tables_dir, "yellow_trips")
    lake, out = fresh_dir(spark, "lake"), fresh_dir(spark, "rollup")
    held = file_months(trips)
    publish_months(trips, out, held)
    offered = _offered(spark, tables_dir).where("dataset = 'yellow'").collect()  # at most one per month
    new = [r.asDict() for r in offered if (r.year, r.month) not in held]
    if new:
        run_monthly_rollup(spark, lake, out, ingest_listed_files(spark, new, lake, "yellow"))
    return read_history(spark, out)


# The offered files hold August and September 2023, the latter published twice.
CATCH_UP_YELLOW_SQL = PUBLISHED_ROLLUP_SQL.replace(
    "SELECT * FROM yellow_trips",
    """SELECT * FROM yellow_trips
  UNION ALL BY NAME SELECT *, 2023 AS src_year, 8 AS src_month FROM yellow_tripdata_2023_08
  UNION ALL BY NAME SELECT *, 2023 AS src_year, 9 AS src_month FROM yellow_tripdata_2023_09_v2""",
)


def republished_month_changes(
    spark: SparkSession, folder: str, dataset: str = "yellow", year: int = 2023, month: int = 9
) -> DataFrame:
    """Trips that a month's current file holds more or fewer times than the file it replaced."""
    listed = table(spark, folder, "offered_files").where(
        (F.col("dataset") == dataset) & (F.col("year") == year) & (F.col("month") == month)
    )
    last_two = listed.orderBy(F.desc("published_at"), F.desc("file_id")).limit(2).collect()
    if len(last_two) < 2:
        raise ValueError(f"{dataset} {year}-{month:02d} was not republished")
    after, before = (read_source_file(spark, f"{folder.rstrip('/')}/{r.url}", r.file_format) for r in last_two)
    return copy_count_changes(before, after)


REPUBLISHED_MONTH_CHANGES_SQL = """
SELECT * EXCLUDE (old, new), CAST(sum(old) AS BIGINT) AS copies_before, CAST(sum(new) AS BIGINT) AS copies_after
FROM (SELECT *, 1 AS old, 0 AS new FROM yellow_tripdata_2023_09
      UNION ALL BY NAME SELECT *, 0 AS old, 1 AS new FROM yellow_tripdata_2023_09_v2)
GROUP BY ALL HAVING sum(old) <> sum(new)
"""
