"""Row-level checks, deduplication and reproducible sampling of trip rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.calendar import in_file_month
from tripflow.operators import rollup
from tripflow.sources.datasets import YELLOW, DatasetSpec

# Validation rules in the order they are checked; a row is filed under the
# first rule it breaks, or under "ok".
RULES = (
    "pickup_null",
    "stray",
    "dropoff_null",
    "dropoff_before_pickup",
    "zone_null",
    "negative_amount",
    "distance_out_of_range",
)
OK = "ok"
MAX_DISTANCE = 500.0


def first_broken_rule(trips: DataFrame, spec: DatasetSpec = YELLOW) -> Column:
    """The first rule a trip breaks, or ``ok``."""
    pickup, dropoff = rollup.pickup_time(trips, spec), rollup.dropoff_time(trips, spec)
    distance = F.col("trip_distance")
    return (
        F.when(pickup.isNull(), F.lit("pickup_null"))
        .when(~in_file_month(pickup, F.col("src_year"), F.col("src_month")), F.lit("stray"))
        .when(dropoff.isNull(), F.lit("dropoff_null"))
        .when(dropoff < pickup, F.lit("dropoff_before_pickup"))
        .when(F.col(spec.pickup_zone).isNull() | F.col(spec.dropoff_zone).isNull(), F.lit("zone_null"))
        .when(F.col("fare_amount") < 0, F.lit("negative_amount"))
        .when((distance < 0) | (distance > MAX_DISTANCE), F.lit("distance_out_of_range"))
        .otherwise(F.lit(OK))
    )


def check(trips: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Every trip with the ``rule`` it is filed under."""
    return trips.withColumn("rule", first_broken_rule(trips, spec))


def write_checked(trips: DataFrame, root: str, spec: DatasetSpec = YELLOW) -> None:
    """Write checked trips once, partitioned by rule: ``rule=ok`` is the clean
    table and every other partition the quarantine with its reason.

    One write serves both tables.  Good rows, nearly all of them, are written by
    the task that read them; only the quarantine is shuffled, to keep its files
    few.  ``root`` must not exist yet: every check run writes a new
    table, and nothing already there is replaced.
    """
    checked = check(trips, spec)
    broken = checked.filter(F.col("rule") != OK).hint("rebalance", "rule")
    (
        checked.filter(F.col("rule") == OK)
        .union(broken)
        .write.mode("errorifexists")
        .partitionBy("rule")
        .parquet(root)
    )


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """Trips that broke no rule."""
    return spark.read.parquet(root).filter(F.col("rule") == OK).drop("rule")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Trips that broke a rule, with the first rule broken."""
    return spark.read.parquet(root).filter(F.col("rule") != OK)


def rule_counts(checked: DataFrame) -> DataFrame:
    """Rows per rule, one row for every rule and ``ok`` even when none."""
    names = (*RULES, OK)
    wide = checked.agg(*[F.count(F.when(F.col("rule") == r, 1)).alias(r) for r in names])
    return wide.unpivot([], list(names), "rule", "rows")


def dedupe(trips: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing every column (NULL equals NULL).

    Copies are collapsed map-side before the shuffle, so a row repeated
    millions of times costs one row per task.
    """
    return trips.dropDuplicates()


# Uniform draw in [0, 1) from a 64-bit hash.
_TWO_53 = float(2**53)


def _uniform(h: Column, k: Column) -> Column:
    return F.pmod(F.xxhash64(h, k), F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _kept_copies(h: Column, lo: Column, hi: Column, fraction: float) -> Column:
    """How many of copies ``lo`` .. ``hi`` of one distinct row are kept."""
    return F.aggregate(
        F.sequence(lo, hi),
        F.lit(0),
        lambda acc, k: acc + F.when(_uniform(h, k) < F.lit(fraction), 1).otherwise(0),
    )


def sample_stored_rows(spark: SparkSession, path: str, fraction: float, seed: int) -> DataFrame:
    """Keep each stored row of the Parquet table at ``path`` with probability
    ``fraction``, drawn from a hash of (seed, file name, row index in file).

    Every physical row -- every copy of a repeated row -- has its own
    position, so draws are independent; the position does not depend on how
    Spark splits the files into tasks, so the sample is the same however the
    scan is partitioned.  The filter runs inside the scan's stage: no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    stored = spark.read.parquet(path)
    position = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"))
    draw = _uniform(position, F.col("_metadata.row_index"))
    return stored.filter(draw < F.lit(fraction)).select(*stored.columns)


def sample_rows(trips: DataFrame, fraction: float, seed: int, block: int = 1024) -> DataFrame:
    """Keep each row -- each copy of a repeated row separately -- with
    probability ``fraction``; the same seed gives the same sample however the
    input is partitioned or ordered.

    Identical rows cannot be told apart, so rows are first counted per
    distinct value (combined map-side).  Copy ``k`` of a distinct row is kept
    when a hash of (seed, row, k) falls below ``fraction``, which is an
    independent draw per copy.  Rows repeated more than ``block`` times are
    split into blocks of copies that are spread over tasks before drawing,
    so a hot row never loads one task with all its copies.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = trips.columns
    # The hash skips NULL fields, so NULL markers keep rows that differ only
    # in where their NULLs sit on separate draws.
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    counted = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")).withColumn("_h", row_hash)
    small = counted.filter(F.col("_m") <= block).withColumn(
        "_keep", _kept_copies(F.col("_h"), F.lit(1).cast("long"), F.col("_m"), fraction)
    )
    blocks = (
        counted.filter(F.col("_m") > block)
        .withColumn("_b", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 1) / block))))
        .repartition("_h", "_b")
    )
    lo = F.col("_b") * block + 1
    hi = F.least(F.col("_m"), (F.col("_b") + 1) * block)
    hot = blocks.withColumn("_keep", _kept_copies(F.col("_h"), lo, hi, fraction)).drop("_b")
    both = small.unionByName(hot).filter(F.col("_keep") > 0)
    return both.select(F.explode(F.array_repeat(F.lit(0), F.col("_keep"))).alias("_copy"), *cols).drop("_copy")


def copy_count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between two tables, with both numbers.

    NULL equals NULL.  Copies are counted before the one shuffle.
    """
    columns = before.columns
    sides = before.withColumns({"copies_before": F.lit(1), "copies_after": F.lit(0)}).unionByName(
        after.withColumns({"copies_before": F.lit(0), "copies_after": F.lit(1)})
    )
    return (
        sides.groupBy(*columns)
        .agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
        .where("copies_before <> copies_after")
    )
