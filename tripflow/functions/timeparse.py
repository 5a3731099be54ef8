"""Wall-clock time handling.

Trip times are local wall-clock readings without a zone.  They are held as
``timestamp_ntz`` so that no session time zone can move them.  Text times are
accepted only in the exact layout ``yyyy-MM-dd HH:mm:ss``; everything else
becomes NULL instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact text layout of a trip time: ASCII digits, one space, nothing around it.
# Year 0000 is rejected: it is no year of the common era, and clients such as
# Python's datetime cannot hold it.
WALLCLOCK_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_wallclock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``, NULL otherwise.

    The shape check rejects ``T`` separators, fractions, padding,
    non-ASCII digits and year 0000; ``try_cast`` then rejects impossible
    dates such as 2023-02-29 or hour 25.  Neither step depends on the session time zone.
    """
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast(T.TimestampNTZType()))


def as_wallclock(col: Column, dtype: T.DataType) -> Column:
    """Bring a pickup or drop-off column of any stored type to wall-clock time.

    ``timestamp_ntz`` is kept as is, a zoned ``timestamp`` is read in the
    session zone, and text is parsed with :func:`parse_wallclock`.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, T.TimestampType):
        return col.cast(T.TimestampNTZType())
    if isinstance(dtype, T.StringType):
        return parse_wallclock(col)
    raise TypeError(f"cannot read a trip time from a {dtype.simpleString()} column")
