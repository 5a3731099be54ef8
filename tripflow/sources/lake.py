"""The partitioned trip lake and the published rollup table.

Layout: ``<root>/<dataset>/year=<Y>/month=<M>/`` with the month not padded.
Rows carry their file month as ``src_year``/``src_month``; on disk these are
the ``year``/``month`` partition directories.  Writes replace only the
partitions present in the written rows (dynamic partition overwrite), so a
rerun of one month never touches another.  Streams add rows to a month in
``arrival=<id>`` folders inside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.conform import to_declared
from tripflow.sources.datasets import ROLLUP_SCHEMA

Period = tuple[int, int]

# Folder level inside a month for rows that a stream added.
ARRIVAL = "arrival"


def check_periods(periods: Iterable[Sequence[int]]) -> list[Period]:
    """Validate and normalise a list of (year, month) periods, sorted and unique."""
    out = set()
    for p in periods:
        year, month = int(p[0]), int(p[1])
        if not 1 <= month <= 12:
            raise ValueError(f"month out of range in period {tuple(p)}")
        out.add((year, month))
    if not out:
        raise ValueError("at least one (year, month) period is required")
    return sorted(out)


def dataset_root(lake_root: str, dataset: str) -> str:
    return f"{lake_root.rstrip('/')}/{dataset}"


def partition_dir(root: str, year: int, month: int) -> str:
    """Directory of one month under a partitioned table root."""
    return f"{root.rstrip('/')}/year={int(year)}/month={int(month)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any URI Hadoop can open)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it is absent)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def list_months(spark: SparkSession, root: str) -> list[Period]:
    """The (year, month) partitions present under a table root, from the listing only.

    Directory names are parsed as integers, so ``month=1`` never matches
    months 10 to 12.
    """
    fs, hpath = _fs(spark, f"{root.rstrip('/')}/year=*/month=*")
    statuses = fs.globStatus(hpath) or []
    months = set()
    for status in statuses:
        if not status.isDirectory():
            continue
        p = status.getPath()
        month_name, year_name = p.getName(), p.getParent().getName()
        try:
            months.add((int(year_name.split("=", 1)[1]), int(month_name.split("=", 1)[1])))
        except (IndexError, ValueError):
            continue
    return sorted(months)


def replace_partitions(
    df: DataFrame, root: str, partition_cols: Sequence[str] = ("year", "month"), rebalance: bool = True
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``, replacing only
    the partitions present in ``df`` and leaving all others as they are.

    A write with no rows changes nothing.  With ``rebalance`` the rows are
    first rebalanced on the partition columns, so each partition gets files
    of the advisory size (a large partition is split over several tasks)
    rather than one small file per task and partition.  Input whose tasks
    already hold a single partition each -- one monthly file -- needs no
    such shuffle and is written as read.
    """
    out = df.hint("rebalance", *partition_cols) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(root)
    )


def clear_partition(spark: SparkSession, root: str, year: int, month: int, schema: T.StructType) -> None:
    """Replace one month of a year/month partitioned table by no rows."""
    data = T.StructType([f for f in schema.fields if f.name not in ("year", "month")])
    spark.createDataFrame([], data).write.mode("overwrite").parquet(partition_dir(root, year, month))


def write_file_months(df: DataFrame, root: str, rebalance: bool = True) -> None:
    """Store trip rows in the partitions of their file month (``src_year``/``src_month``)."""
    replace_partitions(
        df.withColumnRenamed("src_year", "year").withColumnRenamed("src_month", "month"),
        root,
        rebalance=rebalance,
    )


def add_arrival(df: DataFrame, root: str, arrival: str) -> None:
    """Add trip rows to their file months as one arrival; the rest of each month stays.

    Writing the same arrival again replaces what it wrote before.
    """
    rows = df.withColumnsRenamed({"src_year": "year", "src_month": "month"}).withColumn(ARRIVAL, F.lit(arrival))
    replace_partitions(rows, root, ("year", "month", ARRIVAL), rebalance=False)


def _month_sources(spark: SparkSession, month_dir: str) -> list[tuple[bool, str]]:
    """What to read for one month: (holds arrivals, path) for its own files and its arrivals."""
    names = list_names(spark, month_dir)
    if not any(n.startswith(f"{ARRIVAL}=") for n in names):
        return [(False, month_dir)]
    own = [(False, f"{month_dir}/*.parquet")] if any(n.endswith(".parquet") for n in names) else []
    return own + [(True, f"{month_dir}/{ARRIVAL}=*")]


def union_settling_types(parts: list[DataFrame]) -> DataFrame:
    """Union monthly parts by name, without regard to case.

    A column whose type differs between parts becomes the wider numeric type, or text
    when the types are not both numbers, so one drifted month cannot fail the rest.
    """
    types: dict[str, set] = {}
    for part in parts:
        for field in part.schema.fields:
            types.setdefault(field.name.lower(), set()).add(field.dataType)
    to_text = {
        name for name, ts in types.items()
        if len(ts) > 1 and not all(isinstance(t, T.NumericType) for t in ts)
    }
    fixed = [p.withColumns({c: F.col(c).cast("string") for c in p.columns if c.lower() in to_text}) for p in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), fixed)


def _present_sources(spark: SparkSession, root: str, periods: Iterable[Sequence[int]]) -> list[tuple[bool, str]]:
    """What to read for the requested months; an absent one raises ``FileNotFoundError``."""
    dirs = [partition_dir(root, y, m) for y, m in check_periods(periods)]
    absent = [d for d in dirs if not path_exists(spark, d)]
    if absent:
        raise FileNotFoundError(f"lake months absent: {absent}")
    return [source for d in dirs for source in _month_sources(spark, d)]


def read_months(
    spark: SparkSession,
    root: str,
    periods: Iterable[Sequence[int]],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of the requested file months of one dataset, read by partition directory.

    Only the requested directories are listed and read.  A requested month
    that is absent raises ``FileNotFoundError`` instead of giving an empty
    result.  Months are read with the types their files have, those with equal types
    together.  With ``schema`` (data columns, without the period) only those
    columns are returned, converted to those types; without it, all columns with types
    that hold the values of every month.  The period comes back as ``src_year`` and
    ``src_month`` (int).
    """
    alike: dict[tuple[bool, str], list[str]] = {}
    for arrived, path in _present_sources(spark, root, periods):  # reads one footer per month, and one for its arrivals
        alike.setdefault((arrived, spark.read.parquet(path).schema.json()), []).append(path)
    parts = [_with_file_month(spark.read, root, same) for same in alike.values()]
    if schema is None:
        return union_settling_types(parts)
    period = [T.StructField(name, T.IntegerType()) for name in ("src_year", "src_month")]
    wanted = T.StructType([f for f in schema.fields if f.name not in ("src_year", "src_month", "year", "month")] + period)
    return reduce(DataFrame.unionByName, [to_declared(part, wanted) for part in parts])


def read_month_columns(spark: SparkSession, root: str, periods: Iterable[Sequence[int]], columns: str) -> DataFrame:
    """Some columns of the requested file months; NULL in months whose files lack them."""
    alike: dict[bool, list[str]] = {}
    for arrived, path in _present_sources(spark, root, periods):
        alike.setdefault(arrived, []).append(path)
    parts = [_with_file_month(spark.read.schema(columns), root, same) for same in alike.values()]
    return reduce(DataFrame.unionByName, parts)


def _with_file_month(reader: DataFrameReader, root: str, paths: list[str]) -> DataFrame:
    df = reader.option("basePath", root.rstrip("/")).parquet(*paths)
    return df.withColumn("src_year", F.col("year").cast("int")).withColumn(
        "src_month", F.col("month").cast("int")
    ).drop("year", "month", ARRIVAL)


def read_history(spark: SparkSession, root: str, schema: T.StructType = ROLLUP_SCHEMA) -> DataFrame:
    """Every partition of a year/month partitioned table, with its declared schema.

    The partition columns take their types from ``schema``, not from the
    directory names.
    """
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
