"""Plan shape of every report: built-in expressions only, no cross joins."""

import pytest
from tripflow.plans import quality_reports

NO_ORACLE = [
    quality_reports.sample_trips_by_month,
    quality_reports.approx_distinct_routes,
    quality_reports.approx_tip_ratio_quantiles,
    quality_reports.approx_distance_quantiles,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_month_scan_lists_only_requested_months(spark, sf001):
    from tripflow.plans import rollup_jobs

    files = rollup_jobs.scan_month(spark, sf001, [(2024, 2)]).inputFiles()
    assert files and all("/year=2024/month=2/" in f for f in files)


def test_row_sampler_stays_in_the_jvm(spark, sf001):
    from tripflow.operators import quality

    df = quality.sample_rows(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), 0.01, 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in PYTHON_NODES + CROSS_NODES:
        assert node not in plan


def test_stored_sampler_has_no_shuffle(spark, sf001):
    from tripflow.operators import quality

    df = quality.sample_stored_rows(spark, f"{sf001}/yellow_trips.parquet", 0.01, 3)
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    ["zone_hourly_demand", "top_routes_per_month", "peak_hour_per_zone", "zone_share_of_month", "zone_month_over_month",
     "weekday_hour_profile", "hourly_zero_fill"],
)
def test_sums_of_trips_skip_the_rollup(spark, sf001, report):
    """Trips are summed at the report's own grain: no shuffle carries all keys of the rollup."""
    from tripflow.plans import rollup_reports

    plan = getattr(rollup_reports, report)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("DOLocationID" in s and "hour" in s for s in shuffles)


def test_csv_files_are_split_unless_fields_span_lines(spark, tmp_path):
    from tripflow.sources.ingest import read_source_file

    path = str(tmp_path / "month.csv")
    spark.range(200_000).selectExpr("id", "id * 7 AS other").coalesce(1).write.csv(path, header=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        assert read_source_file(spark, path, "csv").rdd.getNumPartitions() > 1
        assert read_source_file(spark, path, "csv", multi_line=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
