"""Conversion of trip rows to declared column types.

Monthly files drift: the same column can be text in one era, ``bigint`` in
one month and ``double`` in the next.  Each month is therefore converted to
the declared types on its own, before months are unioned or read together.
Text is parsed strictly and anything unreadable becomes NULL; no row is
dropped and no error is raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.text import parse_double, parse_int
from tripflow.functions.timeparse import as_wallclock
from tripflow.sources.datasets import YELLOW_DECLARED

# How the text-era yellow CSV columns are read; columns not listed stay text.
YELLOW_TEXT_TYPES = {
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "PULocationID": T.IntegerType(),
    "DOLocationID": T.IntegerType(),
    "fare_amount": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "src_year": T.IntegerType(),
    "src_month": T.IntegerType(),
}


def convert(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert ``col`` of type ``source`` to ``target`` without raising.

    Text goes through the strict parsers; other types use ``try_cast`` so an
    out-of-range value becomes NULL instead of failing the job.
    """
    if source == target:
        return col
    if isinstance(target, (T.TimestampNTZType,)):
        return as_wallclock(col, source)
    if isinstance(source, T.StringType):
        if isinstance(target, T.DoubleType):
            return parse_double(col)
        if isinstance(target, (T.IntegerType, T.LongType, T.ShortType)):
            return parse_int(col).cast(target)
    return col.try_cast(target)


def convert_columns(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Convert the named columns of ``df`` in place; keep every other column."""
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {
            name: convert(F.col(name), present[name], target).alias(name)
            for name, target in types.items()
            if name in present
        }
    )


def to_declared(df: DataFrame, declared: T.StructType = YELLOW_DECLARED) -> DataFrame:
    """Project ``df`` onto the declared columns with their declared types.

    Names match without regard to case, as files differ in it.
    """
    present = {f.name.lower(): f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"trip rows lack declared columns {missing}")
    return df.select(
        *[convert(F.col(f.name), present[f.name.lower()], f.dataType).alias(f.name) for f in declared.fields]
    )


def conform_text_yellow(df: DataFrame) -> DataFrame:
    """Typed rows of a text-era yellow month, every input column kept in place."""
    return convert_columns(df, YELLOW_TEXT_TYPES)


def yellow_history(parquet_era: DataFrame, text_era: DataFrame) -> DataFrame:
    """All yellow months of both eras as one table of declared columns.

    Each side is converted before the union, so a type that differs between
    eras never meets an unconverted one.
    """
    return to_declared(parquet_era).unionByName(to_declared(conform_text_yellow(text_era)))
