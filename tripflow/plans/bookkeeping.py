"""Coverage, pending work and restarts from the source listing, the lake and the run log.

These jobs replace a scheduler's per-month sensors and catch-up runs with
table-level answers: which months are expected, listed, stored, published,
failed or changed, all computed in one pass each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.operators import coverage
from tripflow.plans.rollup_jobs import run_monthly_rollup
from tripflow.sources.datasets import DATASETS, TRIP_TABLES
from tripflow.sources.ingest import ingest_listed_files
from tripflow.sources.lake import dataset_root, list_months
from tripflow.sources.tables import table

DEFAULT_RUN_DATE = "2024-05-01"


def lake_tables(spark: SparkSession, tables_dir: str) -> dict[str, list[DataFrame]]:
    """The trip tables in ``tables_dir`` by the dataset whose months they hold."""
    return {ds: [table(spark, tables_dir, t) for t in names] for ds, names in TRIP_TABLES.items()}


def lagged_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data month each scheduler run processes: its run month less two."""
    runs = table(spark, tables_dir, "job_runs")
    return coverage.lagged_periods(runs).select("run_id", "logical_date", "lag_year", "lag_month")


LAGGED_PERIOD_SQL = """
SELECT run_id, logical_date,
       CAST(year(date_trunc('month', logical_date) - INTERVAL 2 MONTH) AS INT) AS lag_year,
       CAST(month(date_trunc('month', logical_date) - INTERVAL 2 MONTH) AS INT) AS lag_month
FROM job_runs
"""

# Expected data months per dataset up to 2024-03, for the DuckDB renderings.
EXPECTED_MONTHS_SQL = """
firsts(dataset, fy, fm) AS (VALUES ('yellow', 2010, 11), ('green', 2013, 11), ('fhv', 2018, 12), ('fhvhv', 2019, 2)),
spine AS (
  SELECT dataset, CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month
  FROM (SELECT dataset, unnest(generate_series(make_date(fy, fm, 1), DATE '2024-03-01', INTERVAL 1 MONTH)) AS m
        FROM firsts))"""

_CURRENT_LISTING_SQL = """
current AS (
  SELECT dataset, year, month, count(*) OVER w AS listings, file_id, file_format, url, published_at,
         row_number() OVER (w ORDER BY published_at DESC, file_id DESC) AS r
  FROM source_files WINDOW w AS (PARTITION BY dataset, year, month))"""

LAKE_COUNTS_SQL = """
lake AS (
  SELECT dataset, src_year AS year, src_month AS month, count(*) AS rows FROM (
    SELECT 'yellow' AS dataset, src_year, src_month FROM yellow_trips
    UNION ALL SELECT 'yellow', src_year, src_month FROM yellow_text_trips
    UNION ALL SELECT 'green', src_year, src_month FROM green_trips
    UNION ALL SELECT 'fhv', src_year, src_month FROM fhv_trips
    UNION ALL SELECT 'fhvhv', src_year, src_month FROM fhvhv_trips) t
  GROUP BY ALL)"""


def period_coverage(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every expected month of every dataset with its lake row count and a present flag."""
    spine = coverage.month_spine(spark, run_date)
    return coverage.period_coverage(spine, coverage.lake_month_counts(lake_tables(spark, tables_dir)))


PERIOD_COVERAGE_SQL = f"""
WITH {EXPECTED_MONTHS_SQL}, {LAKE_COUNTS_SQL}
SELECT s.dataset, s.year, s.month, CAST(coalesce(l.rows, 0) AS BIGINT) AS rows, coalesce(l.rows, 0) > 0 AS present
FROM spine s LEFT JOIN lake l USING (dataset, year, month)
"""


def source_coverage(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every expected month with its listings at the source and the current file."""
    spine = coverage.month_spine(spark, run_date)
    return coverage.source_coverage(spine, table(spark, tables_dir, "source_files"))


SOURCE_COVERAGE_SQL = f"""
WITH {EXPECTED_MONTHS_SQL}, {_CURRENT_LISTING_SQL}
SELECT s.dataset, s.year, s.month, coalesce(c.listings, 0) AS listings, coalesce(c.listings, 0) > 0 AS available,
       c.file_id
FROM spine s LEFT JOIN (SELECT * FROM current WHERE r = 1) c USING (dataset, year, month)
"""


def backfill_ingest(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Listed months that the lake lacks, with the listing to fetch for each.

    The lake here is the folder's trip tables.  ``tripflow.sources.ingest.
    ingest_listed_files`` then ingests the returned files of a dataset in one
    job; a rerun after a stop lists only the months still missing.
    """
    spine = coverage.month_spine(spark, run_date)
    lake = coverage.lake_month_counts(lake_tables(spark, tables_dir))
    return coverage.pending_source_months(spine, table(spark, tables_dir, "source_files"), lake)


BACKFILL_INGEST_SQL = f"""
WITH {EXPECTED_MONTHS_SQL}, {_CURRENT_LISTING_SQL}, {LAKE_COUNTS_SQL}
SELECT c.dataset, c.year, c.month, c.file_id, c.file_format, c.url
FROM spine s JOIN (SELECT * FROM current WHERE r = 1) c USING (dataset, year, month)
WHERE NOT EXISTS (SELECT 1 FROM lake l WHERE l.dataset = c.dataset AND l.year = c.year AND l.month = c.month)
"""


LAKE_MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def lake_months(spark: SparkSession, lake_root: str, datasets=tuple(DATASETS)) -> DataFrame:
    """(dataset, year, month) of every partition in the lake, from the listing only."""
    rows = [(d, y, m) for d in datasets for y, m in list_months(spark, dataset_root(lake_root, d))]
    return spark.createDataFrame(rows, LAKE_MONTHS_SCHEMA)


def backfill_ingest_job(
    spark: SparkSession, source_files: DataFrame, lake_root: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Ingest every listed month the lake lacks, from each dataset's first data
    month to the lagged run month, one job per dataset.

    Pending months are found from the lake's own partitions, so a rerun after
    a stop ingests only the months still missing.  The pending listing is
    bounded by datasets x months and is brought to the driver to schedule the
    reads; the rows themselves never are.  Returns the listing that was
    ingested.
    """
    spine = coverage.month_spine(spark, run_date)
    pending = coverage.pending_source_months(spine, source_files, lake_months(spark, lake_root)).collect()
    for name in DATASETS:
        entries = [r.asDict() for r in pending if r.dataset == name]
        ingest_listed_files(spark, entries, lake_root, name)
    return spark.createDataFrame(pending, coverage.PENDING_LISTING_SCHEMA)


def rollup_pending_runs(
    spark: SparkSession, job_runs: DataFrame, lake_root: str, rollup_root: str, job: str = "aggregate_yellow"
) -> DataFrame | None:
    """Roll up, in one job, every yellow lake month that has no successful run
    of ``job`` in the run log.  Lake months come from the partition listing;
    only the pending month list (bounded by the months of history) reaches
    the driver.  Returns the stray counts, or None when nothing is pending.
    """
    lake = lake_months(spark, lake_root, ("yellow",)).select("year", "month")
    todo = [(r.year, r.month) for r in lake.join(coverage.done_months(job_runs, job), ["year", "month"], "left_anti").collect()]
    if not todo:
        return None
    return run_monthly_rollup(spark, lake_root, rollup_root, todo)


def pending_rollup_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow lake months with no successful rollup run, and their row counts."""
    lake = coverage.lake_month_counts({"yellow": lake_tables(spark, tables_dir)["yellow"]})
    return coverage.pending_rollup_months(lake, table(spark, tables_dir, "job_runs"))


PENDING_ROLLUP_MONTHS_SQL = """
WITH lake AS (
  SELECT src_year AS year, src_month AS month, count(*) AS rows
  FROM (SELECT src_year, src_month FROM yellow_trips UNION ALL SELECT src_year, src_month FROM yellow_text_trips) t
  GROUP BY ALL)
SELECT year, month, rows FROM lake
WHERE NOT EXISTS (SELECT 1 FROM job_runs j WHERE j.job = 'aggregate_yellow' AND j.state = 'success'
                  AND j.data_year = lake.year AND j.data_month = lake.month)
"""


def restart_unfinished_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose latest try did not succeed, to be restarted."""
    return coverage.unfinished_runs(table(spark, tables_dir, "job_runs"))


RESTART_UNFINISHED_RUNS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job, logical_date ORDER BY try_number DESC, run_id DESC) AS k,
         count(*) OVER (PARTITION BY job, logical_date) AS tries
  FROM job_runs)
SELECT job, dataset, logical_date, data_year, data_month, state AS last_state, tries
FROM r WHERE k = 1 AND state IS DISTINCT FROM 'success'
"""


def refresh_changed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months republished at the source after their last successful ingest."""
    return coverage.changed_since_ingest(table(spark, tables_dir, "source_files"), table(spark, tables_dir, "job_runs"))


def refresh_changed_job(
    spark: SparkSession, source_files: DataFrame, job_runs: DataFrame, lake_root: str, rollup_root: str
) -> DataFrame:
    """Re-ingest every month republished after its last successful ingest, then
    rebuild the published rollup partitions of the re-ingested yellow months.

    The changed months (bounded by datasets x months) are brought to the
    driver only to schedule the reads; each dataset's files are ingested in
    one job, and the yellow rollup months in one more.  Returns the months
    that were refreshed.
    """
    changed = coverage.changed_listings(source_files, job_runs).select(
        "dataset", "year", "month", "url", "file_format"
    ).collect()
    for name in DATASETS:
        ingest_listed_files(spark, [r.asDict() for r in changed if r.dataset == name], lake_root, name)
    yellow = sorted((r.year, r.month) for r in changed if r.dataset == "yellow")
    if yellow:
        run_monthly_rollup(spark, lake_root, rollup_root, yellow)
    return spark.createDataFrame([(r.dataset, r.year, r.month) for r in changed], LAKE_MONTHS_SCHEMA)


REFRESH_CHANGED_MONTHS_SQL = f"""
WITH {_CURRENT_LISTING_SQL},
ingested AS (
  SELECT substr(job, 10) AS dataset, data_year AS year, data_month AS month, max(ended_at) AS ingested_at
  FROM job_runs WHERE starts_with(job, 'download_') AND state = 'success' GROUP BY ALL)
SELECT c.dataset, c.year, c.month, c.file_id, c.published_at, i.ingested_at
FROM (SELECT * FROM current WHERE r = 1) c JOIN ingested i USING (dataset, year, month)
WHERE c.published_at > i.ingested_at
"""
