"""The best single split of route-hour trip counts on zone, hour or weekday.

A one-split regression tree, fitted exactly: for every feature and every
threshold (each value but the largest) the squared error of predicting each
side's mean is computed from running sums of count, sum and sum of squares
over the sorted feature values.  One pass aggregates the rows per feature
value; the running sums then span one feature's distinct values only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.demand import FEATURES, LABEL


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    left_mean: float
    right_mean: float
    left_rows: int
    right_rows: int

    def predict(self) -> Column:
        return F.when(F.col(self.feature) <= F.lit(self.threshold), F.lit(self.left_mean)).otherwise(
            F.lit(self.right_mean)
        )


def candidates(rows: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Every candidate split with its side statistics and squared error ``sse``."""
    per_feature = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.lit(i).alias("rank"), F.col(f).cast("double").alias("v"))
                for i, f in enumerate(features)
            ]
        )
    )
    y = F.col(label).cast("long")
    cells = rows.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("ss"))
    stats = (
        cells.select(per_feature.alias("f"), "n", "s", "ss")
        .groupBy("f.feature", "f.rank", "f.v")
        .agg(*(F.sum(name).alias(name) for name in ("n", "s", "ss")))
    )
    running = Window.partitionBy("feature").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("feature")
    c = stats.select(
        "feature", "rank", F.col("v").alias("threshold"),
        F.sum("n").over(running).alias("ln"), F.sum("s").over(running).alias("ls"), F.sum("ss").over(running).alias("lss"),
        F.sum("n").over(whole).alias("tn"), F.sum("s").over(whole).alias("ts"), F.sum("ss").over(whole).alias("tss"),
    ).filter(F.col("tn") > F.col("ln"))
    ln, ls, lss = (F.col(x).cast("double") for x in ("ln", "ls", "lss"))
    rn = (F.col("tn") - F.col("ln")).cast("double")
    rs = (F.col("ts") - F.col("ls")).cast("double")
    rss = (F.col("tss") - F.col("lss")).cast("double")
    sse = (lss - ls * ls / ln) + (rss - rs * rs / rn)
    return c.select(
        "feature", "rank", "threshold",
        (ls / ln).alias("left_mean"), (rs / rn).alias("right_mean"),
        F.col("ln").alias("left_rows"), (F.col("tn") - F.col("ln")).alias("right_rows"),
        sse.alias("sse"),
    )


def best_split(rows: DataFrame, features=FEATURES, label: str = LABEL) -> Split | None:
    """The split with least squared error; ties to the earlier feature, then
    the smaller threshold.  None when no feature has two distinct values."""
    best = (
        candidates(rows, features, label)
        .agg(F.min_by(F.struct("*"), F.struct("sse", "rank", "threshold")).alias("b"))
        .select("b.*")
        .first()
    )
    if best is None or best.feature is None:
        return None
    return Split(best.feature, best.threshold, best.left_mean, best.right_mean, best.left_rows, best.right_rows)


def predict(rows: DataFrame, split: Split) -> DataFrame:
    return rows.withColumn("prediction", split.predict())


def fitted_mae(rows: DataFrame, split: Split, label: str = LABEL) -> float:
    """Mean absolute error of the split over the rows it was fitted on."""
    return rows.agg(F.avg(F.abs(F.col(label) - split.predict())).alias("mae")).first().mae
