"""An idempotent upsert sink for streaming aggregates.

A stateful aggregation in ``update`` mode emits, per micro-batch, the full
current value of every group that changed.  Each batch is written to its own
``log/batch_id=<n>`` partition with overwrite, so a replayed batch after a
failure rewrites the same files instead of adding to them.  The current
table is, per group key, the row of the latest batch -- one aggregate that
Spark combines map-side.

``compact`` folds the log up to its latest batch into a snapshot
``snapshots/through=<n>``; readers then take the newest snapshot plus only
the log partitions after it (pruned by partition), so reads do not grow with
the length of the stream's history.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.lake import list_names, path_exists


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/log"


def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}/snapshots"


class ChangelogSink:
    """``foreachBatch`` target that logs changed groups by batch id.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    folds the log into a new snapshot, so reads stay bounded without a
    separate job.
    """

    def __init__(self, root: str, keys: Sequence[str] = (), compact_every: int | None = None):
        if compact_every is not None and (compact_every < 1 or not keys):
            raise ValueError("compaction needs the group keys and a positive interval")
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_log(self.root)}/batch_id={int(batch_id)}")
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            compact(batch.sparkSession, self.root, self.keys)


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The newest complete snapshot (one whose write committed), if any."""
    folder = _snapshots(root)
    done = []
    for name in list_names(spark, folder):
        m = re.fullmatch(r"through=(\d+)", name)
        if m and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            done.append(int(m.group(1)))
    return max(done) if done else None


def _newer_batches(spark: SparkSession, root: str, through: int | None) -> list[int]:
    """Batches after snapshot ``through`` whose write committed, in order."""
    ids = []
    for name in list_names(spark, _log(root)):
        m = re.fullmatch(r"batch_id=(\d+)", name)
        if m and (through is None or int(m.group(1)) > through) and path_exists(spark, f"{_log(root)}/{name}/_SUCCESS"):
            ids.append(int(m.group(1)))
    return sorted(ids)


def current(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The latest value of every group in a changelog written by :class:`ChangelogSink`.

    Only the newest complete snapshot and the batch folders after it are
    read; the folder names are listed once, so older batches cost nothing.
    """
    through = _latest_snapshot(spark, root)
    newer = _newer_batches(spark, root, through)
    parts = []
    if newer:
        parts.append(
            spark.read.option("basePath", _log(root)).parquet(*[f"{_log(root)}/batch_id={b}" for b in newer])
        )
    if through is not None:
        snap = spark.read.parquet(f"{_snapshots(root)}/through={through}")
        parts.append(snap.withColumn("batch_id", F.lit(through)))
    if not parts:
        raise FileNotFoundError(f"no changelog batches under {root}")
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p.withColumn("batch_id", F.col("batch_id").cast(log.schema["batch_id"].dataType)))
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: Sequence[str]) -> int | None:
    """Fold the changelog up to its latest batch into a new snapshot.

    Returns the batch id the snapshot runs through, or None for an empty log.
    Log partitions stay in place; readers skip those the snapshot covers.
    """
    through = _latest_snapshot(spark, root)
    newer = _newer_batches(spark, root, through)
    if not newer:
        return through
    last = newer[-1]
    state = current(spark, root, keys)
    state.write.mode("overwrite").parquet(f"{_snapshots(root)}/through={int(last)}")
    return int(last)
