"""Running totals over groups of any size.

A plain window puts a whole group into one task.  Here every group is cut into
buckets along its order, the buckets' sums are added up first, and only the
rows of one bucket meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def bucket_count(rows: int) -> int:
    """How many buckets keep about ROWS_PER_BUCKET rows each."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def hash_bucket(hashed: Column, buckets: int) -> Column:
    """The bucket of a 64-bit hash, ascending with the hash."""
    return F.least(F.floor((hashed / F.lit(2.0**64) + 0.5) * buckets), F.lit(buckets - 1)).cast("int")


def running_total(rows: DataFrame, value: str, groups: list[str], bucket: str, order: list, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each row, as ``name``.

    Sums run within ``groups`` along ``bucket`` and then ``order``; ``bucket``
    must never fall as the order rises.  Groups and buckets are never NULL.
    """
    keys = [*groups, bucket]
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_bucket_sum"))
    before = sums.select(*keys, F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(before, keys)
        .withColumn(name, F.col("_before") + F.sum(value).over(within))
        .drop("_before")
    )
