"""Parsing and normalising text fields of old CSV files and base registries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Payment codes of text-era files after trimming and upper-casing, by kind.
PAYMENT_KINDS = {
    "cash": ("CASH", "CSH", "CAS"),
    "card": ("CRD", "CREDIT", "CRE"),
    "no_charge": ("NO CHARGE", "NOC"),
    "dispute": ("DISPUTE", "DIS"),
}


def strip(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_double(text: Column) -> Column:
    """A decimal number written as text, NULL for anything else."""
    trimmed = strip(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(T.DoubleType()))


def parse_int(text: Column) -> Column:
    """An integer written as text, NULL for anything else or out of range."""
    trimmed = strip(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(T.IntegerType()))


def normalise_code(text: Column) -> Column:
    """Trim and upper-case an identifier such as a base number; NULL stays NULL."""
    return F.upper(strip(text))


def payment_kind(text: Column) -> Column:
    """Map a text-era payment code to cash, card, no_charge, dispute, unknown or other."""
    code = normalise_code(text)
    kind = F.when(text.isNull(), F.lit("unknown"))
    for name, codes in PAYMENT_KINDS.items():
        kind = kind.when(code.isin(*codes), F.lit(name))
    return kind.otherwise(F.lit("other"))
