"""Ingest jobs: monthly files into the partitioned trip lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.datasets import TRIP_TABLES
from tripflow.sources.ingest import ingest_filed_parts, ingest_month
from tripflow.sources.lake import dataset_root, read_history, read_months
from tripflow.sources.tables import table
from tripflow.plans.workspace import fresh_dir

_PERIOD_ONLY = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def month_file(trips: DataFrame, year: int, month: int) -> DataFrame:
    """The rows of one file month of a trip table, as its monthly file holds them."""
    return trips.filter((F.col("src_year") == year) & (F.col("src_month") == month)).drop("src_year", "src_month")


def ingest_month_parquet(
    spark: SparkSession, tables_dir: str, dataset: str = "yellow", year: int = 2024, month: int = 1
) -> DataFrame:
    """Ingest one month of a dataset twice (a rerun) and read the partition back."""
    lake = fresh_dir(spark, "lake")
    source = table(spark, tables_dir, f"{dataset}_trips")
    for _ in range(2):
        ingest_month(month_file(source, year, month), lake, dataset, year, month)
    return read_months(spark, dataset_root(lake, dataset), [(year, month)])


INGEST_MONTH_PARQUET_SQL = "SELECT * FROM yellow_trips WHERE src_year = 2024 AND src_month = 1"


def stored_rows(spark: SparkSession, lake_root: str, datasets) -> DataFrame:
    """Rows stored per dataset and file month, counted from the lake partitions."""
    out = None
    for name in datasets:
        part = (
            read_history(spark, dataset_root(lake_root, name), _PERIOD_ONLY)
            .groupBy(F.lit(name).alias("dataset"), F.col("year").alias("src_year"), F.col("month").alias("src_month"))
            .agg(F.count(F.lit(1)).alias("trips"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def fill_lake(spark: SparkSession, tables_dir: str, lake_root: str) -> None:
    """Store every month of the trip tables of the four datasets, one write per dataset."""
    for dataset, names in TRIP_TABLES.items():
        parts = [(table(spark, tables_dir, name), "csv" if name == "yellow_text_trips" else "parquet") for name in names]
        ingest_filed_parts(parts, lake_root, dataset)


def ingest_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every month of the four datasets and report the rows stored per dataset and file month."""
    lake = fresh_dir(spark, "lake")
    fill_lake(spark, tables_dir, lake)
    return stored_rows(spark, lake, TRIP_TABLES)


INGEST_ALL_DATASETS_SQL = """
SELECT dataset, src_year, src_month, count(*) AS trips FROM (
  SELECT 'yellow' AS dataset, src_year, src_month FROM yellow_trips
  UNION ALL SELECT 'yellow', src_year, src_month FROM yellow_text_trips
  UNION ALL SELECT 'green', src_year, src_month FROM green_trips
  UNION ALL SELECT 'fhv', src_year, src_month FROM fhv_trips
  UNION ALL SELECT 'fhvhv', src_year, src_month FROM fhvhv_trips) t
GROUP BY ALL
"""
