"""Ingest of monthly trip files into the lake.

A month of a dataset is one published file.  Ingest stores all of its rows
and columns in the lake partition of that month; a rerun replaces exactly
that partition.  Text-era CSV files are converted to declared types on the
way in, so every lake month is typed Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.conform import conform_text_yellow
from tripflow.sources.lake import dataset_root, partition_dir, union_settling_types, write_file_months

# How monthly CSV files are read: a header line, quoted fields that may hold
# separators, white space kept as written.  Fields that hold line breaks need
# multi_line, which reads each file in one task; other files are split.  An unquoted empty
# field is NULL and a quoted empty field is empty text; the NUL character
# stands in as the reader's NULL marker so the two stay apart.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Which listing a lake month's rows came from, where the ingest kept it.
LISTING_COLUMNS = "listing_id bigint, listing_published_at timestamp_ntz"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def source_address(template: str, dataset: str, year: int, month: int) -> str:
    """Where a source keeps one month's file: ``template`` with {dataset}, {year} and {month} (two digits) filled in."""
    return template.format(dataset=dataset, year=int(year), month=f"{int(month):02d}")


def read_source_file(spark: SparkSession, path: str, file_format: str, multi_line: bool = False) -> DataFrame:
    """Rows of one monthly file as published: Parquet as stored, CSV as text.

    ``multi_line`` is for CSV files whose quoted fields hold line breaks.
    """
    if file_format == "parquet":
        return spark.read.parquet(path)
    if file_format == "csv":
        return spark.read.options(**CSV_READ_OPTIONS).csv(path, multiLine=multi_line)
    raise ValueError(f"unsupported file format {file_format!r}")


def as_lake_rows(rows: DataFrame, dataset: str, file_format: str) -> DataFrame:
    """Rows of a file in their lake form: text-era yellow is converted to types."""
    rows = rows.drop("src_year", "src_month")
    if file_format == "csv" and dataset == "yellow":
        rows = conform_text_yellow(rows)
    return rows


def ingest_month(
    rows: DataFrame, lake_root: str, dataset: str, year: int, month: int, file_format: str = "parquet"
) -> str:
    """Store one month's file rows in ``<lake>/<dataset>/year=Y/month=M``.

    All rows and columns are kept; repeats stay.  A month without rows at
    the source raises ``FileNotFoundError`` and leaves the partition as it
    was.  Returns the partition directory.
    """
    year, month = int(year), int(month)
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range: {month}")
    data = as_lake_rows(rows, dataset, file_format)
    if data.isEmpty():
        raise FileNotFoundError(f"no {dataset} file rows at the source for {year}-{month:02d}")
    root = dataset_root(lake_root, dataset)
    write_file_months(
        data.withColumn("src_year", F.lit(year)).withColumn("src_month", F.lit(month)), root, rebalance=False
    )
    return partition_dir(root, year, month)


def ingest_file(
    spark: SparkSession, path: str, file_format: str, lake_root: str, dataset: str, year: int, month: int,
    multi_line: bool = False,
) -> str:
    """Read one published file and store it as its dataset's month in the lake."""
    return ingest_month(read_source_file(spark, path, file_format, multi_line), lake_root, dataset, year, month, file_format)


def ingest_filed_rows(rows: DataFrame, lake_root: str, dataset: str, file_format: str = "parquet") -> None:
    """Store rows that already carry their file month, all months in one write.

    Each distinct ``src_year``/``src_month`` becomes one partition of the
    dataset; only those partitions are replaced.  The rows are rebalanced by
    month first, because a table's splits may mix months and would otherwise
    leave many small files in every month.
    """
    if file_format == "csv" and dataset == "yellow":
        rows = conform_text_yellow(rows)
    write_file_months(rows, dataset_root(lake_root, dataset))


def ingest_filed_parts(parts: list[tuple[DataFrame, str]], lake_root: str, dataset: str) -> None:
    """:func:`ingest_filed_rows` for several (rows, file format) tables of one dataset.

    All are stored in one write, so a month that more than one of them holds keeps
    the rows of each.
    """
    rows = [conform_text_yellow(r) if fmt == "csv" and dataset == "yellow" else r for r, fmt in parts]
    write_file_months(union_settling_types(rows), dataset_root(lake_root, dataset))


def ingest_listed_files(
    spark: SparkSession, listing: Iterable[dict], lake_root: str, dataset: str, multi_line: bool = False,
    keep_listing: bool = False,
) -> list[tuple[int, int]]:
    """Ingest many listed files of one dataset, each as its month, with its own column types.

    ``listing`` holds dicts with ``year``, ``month``, ``url`` and
    ``file_format``.  Files with equal columns are written together, others apart,
    so no value changes its type.  A write replaces only its months; each file holds
    one month, so it needs no shuffle.  With ``keep_listing`` the rows also carry
    the listing's file_id and published_at, as :data:`LISTING_COLUMNS`.  A file
    without rows changes nothing.  Returns the months written.
    """
    alike: dict[tuple, list[DataFrame]] = {}
    months = []
    for entry in listing:
        y, m, fmt = int(entry["year"]), int(entry["month"]), entry["file_format"]
        rows = as_lake_rows(read_source_file(spark, entry["url"], fmt, multi_line), dataset, fmt)
        columns = {"src_year": F.lit(y), "src_month": F.lit(m)}
        if keep_listing:
            columns |= {
                "listing_id": F.lit(entry["file_id"]).cast("bigint"),
                "listing_published_at": F.lit(str(entry["published_at"])).cast("timestamp_ntz"),
            }
        kind = (fmt, *sorted((f.name, f.dataType.json()) for f in rows.schema.fields))
        alike.setdefault(kind, []).append(rows.withColumns(columns))
        months.append((y, m))
    for parts in alike.values():
        write_file_months(reduce(DataFrame.unionByName, parts), dataset_root(lake_root, dataset), rebalance=False)
    return sorted(months)
