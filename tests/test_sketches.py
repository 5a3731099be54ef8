"""Sketch queries within their error bounds, and the sampling laws."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import duck
from tripflow.operators import quality
from tripflow.plans import quality_reports
from tripflow.plans.workspace import fresh_dir


def test_distinct_routes_within_five_percent(spark, sf01):
    got = quality_reports.approx_distinct_routes(spark, sf01).toPandas().set_index(["year", "month"])
    exact = duck(sf01, """
        SELECT CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month,
               count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                              THEN PULocationID * 1000 + DOLocationID END) AS routes,
               count(DISTINCT PULocationID) AS zones
        FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND year(tpep_pickup_datetime) = src_year
          AND month(tpep_pickup_datetime) = src_month GROUP BY ALL""").set_index(["year", "month"])
    joined = got.join(exact, rsuffix="_exact")
    assert len(joined) == len(exact)
    assert ((joined.routes - joined.routes_exact).abs() <= 0.05 * joined.routes_exact).all()
    assert ((joined.zones - joined.zones_exact).abs() <= 0.05 * joined.zones_exact).all()


def _rank_ok(values: pd.Series, q: float, got: float) -> bool:
    s = values.sort_values().reset_index(drop=True)
    n = len(s)
    lo, hi = (s < got).sum(), (s <= got).sum()
    target = q * n
    return got in set(s) and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distance_quantiles_within_one_percent_of_rank(spark, sf01):
    got = quality_reports.approx_distance_quantiles(spark, sf01).toPandas()
    raw = duck(sf01, "SELECT PULocationID, trip_distance FROM yellow_trips WHERE trip_distance IS NOT NULL")
    for r in got.itertuples():
        vals = raw[raw.PULocationID.isna()].trip_distance if pd.isna(r.PULocationID) else raw[raw.PULocationID == r.PULocationID].trip_distance
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.95, r.p95)


def test_tip_ratio_quantiles_within_one_percent_of_rank(spark, sf01):
    got = quality_reports.approx_tip_ratio_quantiles(spark, sf01).toPandas()
    raw = duck(sf01, """
        SELECT CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month,
               tip_amount / fare_amount AS r FROM yellow_trips
        WHERE tpep_pickup_datetime IS NOT NULL AND year(tpep_pickup_datetime) = src_year
          AND month(tpep_pickup_datetime) = src_month AND tip_amount IS NOT NULL AND fare_amount IS NOT NULL
          AND fare_amount <> 0""")
    for r in got.itertuples():
        vals = raw[(raw.year == r.year) & (raw.month == r.month)].r
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def test_sample_is_reproducible_sub_multiset(spark, sf01):
    trips = spark.read.parquet(f"{sf01}/yellow_trips.parquet")
    a = quality.sample_rows(trips, 0.01, 11)
    b = quality.sample_rows(trips.repartition(13).orderBy(F.rand(1)), 0.01, 11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(trips).count() == 0
    c = quality.sample_rows(trips, 0.01, 12)
    assert a.exceptAll(c).count() > 0
    n, k = trips.count(), a.count()
    assert 0.008 * n <= k <= 0.012 * n


def test_sample_draws_each_copy_on_its_own(spark):
    # One made-up row repeated 5,000 times: more copies than one block holds.
    rows = spark.createDataFrame([(1, "x")] * 5000, "a int, b string")
    kept = quality.sample_rows(rows, 0.1, 5, block=512).count()
    assert 400 <= kept <= 600
    assert quality.sample_rows(rows, 0.1, 5, block=512).count() == kept
    assert quality.sample_rows(rows, 1.0, 5, block=512).count() == 5000
    assert quality.sample_rows(rows, 0.0, 5, block=512).count() == 0


def test_stored_sample_ignores_scan_splits(spark, sf01):
    path = f"{sf01}/yellow_trips.parquet"
    a = quality.sample_stored_rows(spark, path, 0.01, 11)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = quality.sample_stored_rows(spark, path, 0.01, 11)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    trips = spark.read.parquet(path)
    assert a.exceptAll(trips).count() == 0
    assert a.exceptAll(quality.sample_stored_rows(spark, path, 0.01, 12)).count() > 0
    per_month = a.groupBy("src_year", "src_month").count().toPandas().set_index(["src_year", "src_month"])["count"]
    sizes = trips.groupBy("src_year", "src_month").count().toPandas().set_index(["src_year", "src_month"])["count"]
    for key, n in sizes.items():
        assert 0.006 * n <= per_month.get(key, 0) <= 0.014 * n


def test_checked_table_is_never_overwritten(spark, sf001):
    root = fresh_dir(spark, "checked")
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    quality.write_checked(trips, root)
    clean, quarantine = quality.read_clean(spark, root), quality.read_quarantine(spark, root)
    assert clean.count() + quarantine.count() == trips.count()
    assert "rule" not in clean.columns and quarantine.filter("rule = 'ok'").count() == 0
    with pytest.raises(Exception):
        quality.write_checked(trips, root)


def test_sketch_bounds_hold_on_odd_rows(spark, odd_dir):
    test_distinct_routes_within_five_percent(spark, odd_dir)
    test_distance_quantiles_within_one_percent_of_rank(spark, odd_dir)
    test_tip_ratio_quantiles_within_one_percent_of_rank(spark, odd_dir)


def test_rows_differing_in_null_positions_draw_separately(spark):
    # Made-up rows: the same values with the NULL in different columns.
    rows = spark.createDataFrame([(1, None)] * 3000 + [(None, 1)] * 3000, "a int, b int")
    kept = {(r.a, r.b): r["count"] for r in quality.sample_rows(rows, 0.5, 9).groupBy("a", "b").count().collect()}
    assert set(kept) == {(1, None), (None, 1)}
    assert kept[(1, None)] != kept[(None, 1)]
