"""Monthly files whose columns differ in type and in the case of their names."""

from pyspark.sql import functions as F

from tripflow.plans.workspace import fresh_dir
from tripflow.sources.ingest import ingest_listed_files
from tripflow.sources.lake import read_months


def _listed(spark, folder, files):
    for month, rows in files.items():
        rows.write.parquet(f"{folder}/{month}")
    return [{"year": 2024, "month": month, "url": f"{folder}/{month}", "file_format": "parquet"} for month in files]


def test_case_and_type_differ_between_files_of_one_call(spark, tmp_path):
    base = spark.range(3).select(F.col("id").cast("int").alias("VendorID"))
    files = {
        1: base.withColumn("Airport_fee", F.lit("1.75")),
        2: base.withColumn("airport_fee", F.lit(1.25)),
        3: base.withColumn("airport_fee", F.lit(None).cast("double")).withColumn("extra", F.lit(2)),
    }
    lake = fresh_dir(spark, "lake")
    assert ingest_listed_files(spark, _listed(spark, tmp_path, files), lake, "yellow") == [(2024, 1), (2024, 2), (2024, 3)]
    for month, rows in files.items():  # every month keeps its own columns, types and values
        stored = spark.read.parquet(f"{lake}/yellow/year=2024/month={month}")
        assert stored.dtypes == rows.dtypes
        assert sorted(stored.collect()) == sorted(rows.collect())
    together = read_months(spark, f"{lake}/yellow", [(2024, 1), (2024, 2), (2024, 3)])
    assert {(r.src_month, r.Airport_fee, r.extra) for r in together.collect()} == {(1, "1.75", None), (2, "1.25", None), (3, None, 2)}


def test_whole_and_fractional_numbers_keep_their_types(spark, tmp_path):
    files = {1: spark.range(2).select((F.col("id") + 2**60 + 1).alias("trip_time")), 2: spark.range(2).select((F.col("id") + 0.5).alias("trip_time"))}
    lake = fresh_dir(spark, "lake")
    ingest_listed_files(spark, _listed(spark, tmp_path, files), lake, "fhvhv")
    assert {r[0] for r in spark.read.parquet(f"{lake}/fhvhv/year=2024/month=1").collect()} == {2**60 + 1, 2**60 + 2}
