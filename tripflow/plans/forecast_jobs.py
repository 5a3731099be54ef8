"""The week-ahead demand forecast, beside what happened in the latest month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.calendar import month_index
from tripflow.operators import demand, forecast, rollup, rollup_views
from tripflow.plans.rollup_jobs import file_months
from tripflow.plans.rollup_reports import covered_hours
from tripflow.plans.workspace import fresh_dir, materialized
from tripflow.sources.tables import table


def forecast_latest_month(trips: DataFrame, model_root: str, run_date: dt.date | str, overwrite: bool = False) -> DataFrame:
    """Forecast each zone's hourly trips in the latest file month a week ahead, and save the model under the run date.

    Returns a row per hour and zone with its ``trips``, the ``usual`` number (the zone's
    mean over earlier file months, NULL if there are none) and the ``prediction``.
    Zones are those with a trip in any file month.  With too short a history to learn
    from, a zone's mean known a week before is the prediction and no model is saved.
    """
    spark, path = trips.sparkSession, demand.model_path(model_root, run_date)
    demand.check_target(spark, path, overwrite)
    months = [year * 12 + month - 1 for year, month in file_months(trips)]
    counted = rollup.trip_counts(trips).where("qty > 0")
    if not months:
        return spark.createDataFrame([], "hour_start timestamp_ntz, PULocationID int, trips bigint, usual double, prediction double")
    month = month_index(F.year("hour_start"), F.month("hour_start"))
    latest = month == max(months)
    series = rollup_views.hourly_zero_fill(counted, *covered_hours(trips)).where(month.isin(months))
    usual = F.avg(F.when(~latest, F.col("trips"))).over(Window.partitionBy("PULocationID"))
    rows = materialized(spark, forecast.with_past(series).withColumns({"usual": usual, "latest": latest}), "hourly-demand")

    wanted = rows.where("latest")
    past = forecast.learnable(rows, wanted.agg(F.min("hour")).first()[0] or 0)
    if past.isEmpty():
        scored = wanted.withColumn("prediction", F.col("level"))
    else:
        model = forecast.fit(past)
        demand.save(model, path, overwrite)
        scored = demand.score(model, wanted)
    return scored.select("hour_start", "PULocationID", "trips", "usual", F.greatest("prediction", F.lit(0.0)).alias("prediction"))


def week_ahead_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the latest month of the yellow trips."""
    return forecast_latest_month(table(spark, tables_dir, "yellow_trips"), fresh_dir(spark, "models"), dt.date.today())
