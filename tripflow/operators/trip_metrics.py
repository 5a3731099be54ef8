"""Volume, lateness and quality measures over the raw trip tables of any dataset.

Every measure is a single aggregate over narrow projections of the trip
rows, so Spark combines map-side and shuffles one row per group and task.
Cross-dataset measures union the per-dataset projections first and then
aggregate once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.calendar import hour_start, micros_between, month_index
from tripflow.functions.money import safe_ratio
from tripflow.functions.text import normalise_code, parse_double, payment_kind
from tripflow.operators import rollup
from tripflow.sources.datasets import DatasetSpec, spec


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def monthly_volume(trips: DataFrame, ds: DatasetSpec) -> DataFrame:
    """Rows, non-stray trips, completed trips and distinct rows per file month."""
    published = rollup.is_published(trips, ds)
    completed = published & rollup.dropoff_time(trips, ds).isNotNull()
    return trips.groupBy("src_year", "src_month").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(published).alias("trips"),
        _count(completed).alias("completed"),
        F.countDistinct(F.struct(*trips.columns)).alias("distinct_rows"),
    ).select(F.lit(ds.name).alias("dataset"), "src_year", "src_month", "rows", "trips", "completed", "distinct_rows")


def dataset_monthly_volume(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`monthly_volume` of every dataset in ``tables`` (name -> trips)."""
    parts = [monthly_volume(df, spec(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pickup_hours(trips: DataFrame, ds: DatasetSpec) -> DataFrame:
    return rollup.non_stray(trips, ds).select(
        hour_start(rollup.pickup_time(trips, ds)).alias("hour_start"), F.lit(ds.name).alias("dataset")
    )


def hourly_volume(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-stray pickups per wall-clock hour, one column per dataset plus ``total``."""
    names = list(tables)
    hours = None
    for name in names:
        part = _pickup_hours(tables[name], spec(name))
        hours = part if hours is None else hours.unionByName(part)
    counts = [_count(F.col("dataset") == n).alias(n) for n in names]
    out = hours.groupBy("hour_start").agg(*counts)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.withColumn("total", total)


def zone_hourly_volume(trips: DataFrame, ds: DatasetSpec) -> DataFrame:
    """Non-stray trips per pickup hour and pickup zone (integer id, NULL kept),
    with how many have a drop-off zone."""
    return (
        rollup.non_stray(trips, ds)
        .groupBy(
            hour_start(rollup.pickup_time(trips, ds)).alias("hour_start"),
            F.col(ds.pickup_zone).try_cast("int").alias("PULocationID"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.count(ds.dropoff_zone).alias("with_dropoff_zone"))
    )


def missing_zone_rate(trips: DataFrame, ds: DatasetSpec) -> DataFrame:
    """Rows without pickup zone, drop-off zone or both, per file month."""
    pu, do = F.col(ds.pickup_zone).isNull(), F.col(ds.dropoff_zone).isNull()
    return trips.groupBy("src_year", "src_month").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(pu).alias("pu_missing"),
        _count(do).alias("do_missing"),
        _count(pu & do).alias("both_missing"),
    ).withColumn("pu_missing_share", F.col("pu_missing") / F.col("rows"))


def base_monthly_volume(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Trips per dataset, normalised dispatching base and file month."""
    out = None
    for name, df in tables.items():
        part = df.select(
            F.lit(name).alias("dataset"),
            normalise_code(F.col("dispatching_base_num")).alias("base"),
            "src_year",
            "src_month",
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("dataset", "base", "src_year", "src_month").agg(F.count(F.lit(1)).alias("trips"))


def base_affiliation(fhv: DataFrame) -> DataFrame:
    """Per file month, dispatches whose affiliated base is missing, the same as
    or different from the dispatching base after normalisation."""
    disp = normalise_code(F.col("dispatching_base_num"))
    aff = normalise_code(F.col("Affiliated_base_number"))
    both = disp.isNotNull() & aff.isNotNull()
    return fhv.groupBy("src_year", "src_month").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(F.col("Affiliated_base_number").isNull()).alias("affiliated_missing"),
        _count(both & (disp == aff)).alias("same_base"),
        _count(both & (disp != aff)).alias("other_base"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` as a double (may be negative)."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def wait_times(fhvhv: DataFrame) -> DataFrame:
    """Rider wait from request to pickup per licence and file month."""
    ds = spec("fhvhv")
    rows = rollup.non_stray(fhvhv, ds).filter(F.col("request_datetime").isNotNull())
    wait = seconds_between(F.col("request_datetime"), F.col("pickup_datetime"))
    return rows.groupBy("hvfhs_license_num", "src_year", "src_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(wait).alias("mean_wait_s"),
        F.max(wait).alias("max_wait_s"),
        _count(wait < 0).alias("negative_waits"),
    )


def driver_pay_share(fhvhv: DataFrame) -> DataFrame:
    """Driver pay as a share of passenger fare per licence and file month."""
    ds = spec("fhvhv")
    rows = rollup.non_stray(fhvhv, ds).filter(
        F.col("driver_pay").isNotNull() & F.col("base_passenger_fare").isNotNull()
    )
    return (
        rows.groupBy("hvfhs_license_num", "src_year", "src_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("base_passenger_fare").alias("fare_total"),
            F.sum("driver_pay").alias("pay_total"),
            F.sum("tips").alias("tips_total"),
        )
        .select(
            "hvfhs_license_num", "src_year", "src_month", "trips", "fare_total", "pay_total",
            safe_ratio(F.col("pay_total"), F.col("fare_total")).alias("pay_share"),
            "tips_total",
        )
    )


def zone_dataset_share(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-stray trips per pickup month and zone for each dataset, and the
    first dataset's share of their sum."""
    names = list(tables)
    out = None
    for name in names:
        ds = spec(name)
        df = tables[name]
        pickup = rollup.pickup_time(df, ds)
        part = rollup.non_stray(df, ds).select(
            F.year(pickup).alias("year"),
            F.month(pickup).alias("month"),
            F.col(ds.pickup_zone).try_cast("int").alias("PULocationID"),
            F.lit(name).alias("dataset"),
        ).filter(F.col("PULocationID").isNotNull())
        out = part if out is None else out.unionByName(part)
    counts = out.groupBy("year", "month", "PULocationID").agg(
        *[_count(F.col("dataset") == n).alias(n) for n in names]
    )
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return counts.withColumn(f"{names[0]}_share", F.col(names[0]) / total)


def filing_lag(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per dataset by months between pickup month and file month
    (positive: filed late)."""
    out = None
    for name, df in tables.items():
        ds = spec(name)
        pickup = rollup.pickup_time(df, ds)
        lag = month_index(F.col("src_year"), F.col("src_month")) - month_index(F.year(pickup), F.month(pickup))
        part = df.filter(pickup.isNotNull()).select(F.lit(name).alias("dataset"), lag.cast("int").alias("lag_months"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("dataset", "lag_months").agg(F.count(F.lit(1)).alias("rows"))


def duration_band(pickup: Column, dropoff: Column) -> Column:
    """The duration band of a trip; ``missing`` when either time is NULL."""
    us = micros_between(pickup, dropoff)
    return (
        F.when(pickup.isNull() | dropoff.isNull(), F.lit("missing"))
        .when(us < 0, F.lit("negative"))
        .when(us == 0, F.lit("zero"))
        .when(us < 3600 * 1_000_000, F.lit("under_1h"))
        .when(us < 86400 * 1_000_000, F.lit("1h_to_1d"))
        .otherwise(F.lit("over_1d"))
    )


def duration_profile(trips: DataFrame, ds: DatasetSpec) -> DataFrame:
    """Rows per file month and duration band."""
    band = duration_band(rollup.pickup_time(trips, ds), rollup.dropoff_time(trips, ds))
    return trips.groupBy("src_year", "src_month", band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))


def null_profile(trips: DataFrame) -> DataFrame:
    """Per file month and data column: rows and NULL values (NaN is not NULL).

    One pass counts every column; the wide result is then unpivoted to one
    row per column.
    """
    data_cols = [c for c in trips.columns if c not in ("src_year", "src_month")]
    wide = trips.groupBy("src_year", "src_month").agg(
        F.count(F.lit(1)).alias("rows"), *[_count(F.col(c).isNull()).alias(c) for c in data_cols]
    )
    return wide.unpivot(["src_year", "src_month", "rows"], data_cols, "column_name", "nulls").select(
        "src_year", "src_month", "column_name", "rows", "nulls"
    )


def payment_mix(text_trips: DataFrame) -> DataFrame:
    """Trips and tip totals per file month and normalised payment kind."""
    return text_trips.groupBy("src_year", "src_month", payment_kind(F.col("payment_type")).alias("payment")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(parse_double(F.col("tip_amount"))).alias("tips")
    )
