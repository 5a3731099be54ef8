"""Where jobs run from a table folder write their tables.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint folder), never into a
machine-local folder.  Only when neither is set -- a local session such as
a test -- is a temporary folder created and registered as the checkpoint
folder.  Every call gets its own fresh subfolder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``."""
    return f"{shared_root(spark)}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


def materialized(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a fresh shared folder and read it back.

    Used for frames read many times (model training makes one pass per tree
    level): the read-back cuts the lineage, so a lost executor re-reads the
    table instead of recomputing it from the raw trips, its partitions are
    sized by the files rather than by the shuffle that produced them, and
    its rows come back in the same order on every read.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    for tables in _spent[-1:]:
        tables.append(path)
    return spark.read.parquet(path)


#: Tables written inside each open :func:`temporary_tables` block.
_spent: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """A block whose :func:`materialized` tables are removed when it ends: no later result may read them."""
    _spent.append([])
    try:
        yield
    finally:
        for path in _spent.pop():
            _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this module wrote."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Rounds:
    """A table that a job writes anew in each round.

    Each write removes the table of the round before, so the disk holds two at most.
    The last one stays until :meth:`remove`: results may read it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        path, spent = fresh_dir(self.spark, self.name), self.path
        df.write.parquet(path)
        self.path = path
        if spent:
            _remove(self.spark, spent)
        return self.spark.read.parquet(path)

    def remove(self) -> None:
        """Remove the last table, when no result reads it."""
        if self.path:
            _remove(self.spark, self.path)
            self.path = None


@contextmanager
def scratch_table(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`materialized` for a job that is done with the table when the
    block ends: the folder, which this call created, is removed again."""
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        _remove(spark, path)
