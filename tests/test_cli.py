"""The command-line front end runs the jobs on paths it is given."""

from pyspark.sql import functions as F

from tripflow import cli
from tripflow.plans.workspace import fresh_dir
from tripflow.sources import ingest, lake


def test_parser_reads_months():
    args = cli.build_parser().parse_args(["rollup", "--lake-root", "a", "--out-root", "b", "--months", "2024-01", "2024-2"])
    assert args.months == [(2024, 1), (2024, 2)]


def test_rollup_and_backfill_commands(spark, sf001, capsys):
    root = fresh_dir(spark, "lake")
    ingest.ingest_filed_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), root, "yellow")
    out = fresh_dir(spark, "rollup")
    assert cli.main(["rollup", "--lake-root", root, "--out-root", out, "--months", "2024-01"]) == 0
    assert lake.list_months(spark, out) == [(2024, 1)]
    assert cli.main(["backfill", "--lake-root", root, "--out-root", out]) == 0
    assert lake.list_months(spark, out) == lake.list_months(spark, f"{root}/yellow")
    assert cli.main(["backfill", "--lake-root", root, "--out-root", out]) == 0
    assert "nothing pending" in capsys.readouterr().out
    published = lake.read_history(spark, out).agg(F.sum("qty")).first()[0]
    assert published > 0


def test_ingest_backfill_and_refresh_commands(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/green_trips.parquet").filter("src_year = 2024")
    for month in (1, 2):
        trips.filter(F.col("src_month") == month).drop("src_year", "src_month").write.parquet(f"{tmp_path}/green_2024-0{month}")
    root, out = fresh_dir(spark, "lake"), fresh_dir(spark, "rollup")
    source = f"{tmp_path}/{{dataset}}_{{year}}-{{month}}"
    assert cli.main(["ingest", "--dataset", "green", "--file", source, "--month", "2024-1", "--lake-root", root]) == 0
    assert lake.list_months(spark, f"{root}/green") == [(2024, 1)]
    # A made-up listing, and a made-up run log in which February was ingested before its publication.
    listing, runs = f"{tmp_path}/listing", f"{tmp_path}/runs"
    spark.sql(f"""SELECT 1L AS file_id, 'green' AS dataset, 2024 AS year, 2 AS month, 'parquet' AS file_format,
        '{tmp_path}/green_2024-02' AS url, TIMESTAMP_NTZ'2024-04-01 00:00:00' AS published_at""").write.parquet(listing)
    spark.sql("""SELECT 'download_green' AS job, 'success' AS state, 2024 AS data_year, 2 AS data_month,
        TIMESTAMP_NTZ'2024-03-20 00:00:00' AS ended_at""").write.parquet(runs)
    assert cli.main(["backfill-ingest", "--listing", listing, "--lake-root", root, "--run-date", "2024-05-01"]) == 0
    assert lake.list_months(spark, f"{root}/green") == [(2024, 1), (2024, 2)]
    assert cli.main(["refresh", "--listing", listing, "--job-runs", runs, "--lake-root", root, "--out-root", out]) == 0
    assert lake.read_months(spark, f"{root}/green", [(2024, 2)]).count() == trips.filter("src_month = 2").count()
    assert cli.main(["backfill", "--dataset", "green", "--lake-root", root, "--out-root", out]) == 0
    assert lake.list_months(spark, out) == [(2024, 1), (2024, 2)]
