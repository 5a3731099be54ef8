"""Places of regular-expression matches in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: Column | str) -> Column:
    """array<struct<start, end, found>> of all leftmost, non-overlapping matches.

    Code points, end exclusive.  ``pattern`` never matches the empty string.
    The text between the matches gives each one's start.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.char_length(part["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.regexp_extract_all(text, regex, F.lit(0))
    gaps = F.slice(F.split(text, regex, -1), F.lit(1), F.size(found))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    return F.aggregate(parts, start, add, lambda state: state["spans"])
