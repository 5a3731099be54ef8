"""Generated inputs: the strict parsers agree with plain Python parsing."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.functions.text import parse_double
from tripflow.functions.timeparse import parse_wallclock

digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
layouts = st.tuples(
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.sampled_from([" ", "T", "  "]), st.sampled_from(["", ".0", " "]),
)


def _text(t):
    y, mo, d, h, mi, s, sep, tail = t
    return f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{tail}"


def _python(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(layouts, min_size=1, max_size=40))
def test_wallclock_parse_matches_python(spark, samples):
    texts = [_text(t) for t in samples]
    got = [r.p for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_wallclock(F.col("s")).alias("p")).collect()]
    assert got == [_python(t) for t in texts]


numbers = st.one_of(
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,6}(\.[0-9]{0,4})?[ \t]{0,2}\Z"),
    st.from_regex(r"\A[ ]?\.[0-9]{1,3}\Z"),
    st.sampled_from(["", " ", "N/A", "NULL", "1e5", "NaN", "1,5", "--1", "+", "."]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=40))
def test_number_parse_matches_python(spark, samples):
    got = [r.d for r in spark.createDataFrame([(t,) for t in samples], "s string").select(parse_double(F.col("s")).alias("d")).collect()]
    expected = []
    for t in samples:
        s = t.strip()
        expected.append(float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None)
    assert got == expected
