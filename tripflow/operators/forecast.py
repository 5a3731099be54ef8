"""Hourly demand per pickup zone, forecast a week ahead.

A forecast for an hour rests on demand up to 168 hours before it and nothing
later: its inputs are means over that past, and the model that weighs them learns
only from hours that were past by then.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 168
#: Hours that count as recent.
RECENT = 4 * WEEK
INPUTS = ("level", "recent", "same_hour", "city_hour")


def with_past(series: DataFrame) -> DataFrame:
    """A complete hourly series (``hour_start``, ``PULocationID``, ``trips``) with what is known a week before each hour.

    ``level`` is the zone's mean demand, ``recent`` that of the last four weeks, and
    ``same_hour`` that of this hour of the week; ``city_hour`` is the level times all
    zones' demand in this hour of the week.  ``known`` counts the hours behind
    the level; without any, all inputs are 0.
    """
    hours = series.withColumn("hour", F.datediff(F.to_date("hour_start"), F.lit("1970-01-01")) * 24 + F.hour("hour_start"))
    hours = hours.withColumn("week_hour", F.col("hour") % WEEK)

    def past(*keys: str, gap: int = WEEK):
        return Window.partitionBy(*keys).orderBy("hour").rangeBetween(Window.unboundedPreceding, -gap)

    zone, older, same = past("PULocationID"), past("PULocationID", gap=WEEK + RECENT), past("PULocationID", "week_hour")
    known, trips = F.count("trips").over(zone), F.sum("trips").over(zone)
    old_hours, old_trips = F.count("trips").over(older), F.coalesce(F.sum("trips").over(older), F.lit(0))
    # Divided by weeks, not by rows: a zone whose first trip comes later must not change the mean.
    city = F.try_divide(F.sum("trips").over(past("week_hour")), F.count("trips").over(same))
    level = F.try_divide(trips, known)
    inputs = {
        "level": level,
        "recent": F.coalesce(F.try_divide(trips - old_trips, known - old_hours), level),
        "same_hour": F.avg("trips").over(same),
        "city_hour": level * city,
    }
    return hours.select(
        *series.columns, "hour", known.alias("known"), *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in inputs.items())
    )


def fit(rows: DataFrame) -> PipelineModel:
    """Learn how demand follows from the past; hours with a longer past weigh more."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(INPUTS), outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="trips", weightCol="known"),
    ]).fit(rows)


def learnable(rows: DataFrame, first_hour: int) -> DataFrame:
    """Rows that a model may learn from when ``first_hour`` is its first forecast: a week old, of zones with demand by then."""
    return rows.where((F.col("hour") <= first_hour - WEEK) & (F.col("level") > 0))
