"""Parsing helpers for the CSV text delivery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The only accepted timestamp form.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The delivery month follows this prefix in a file name.
FILE_MONTH_PATTERN = r"yellow_tripdata_([0-9]{4}-[0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: str | Column) -> Column:
    """Removes one trailing carriage return, if present."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def decimal_or_null(text: str | Column) -> Column:
    """DOUBLE of a decimal number, null for anything else."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_part_or_null(text: str | Column) -> Column:
    """BIGINT integer part of a decimal number (``1.0`` -> 1, ``-.5`` -> 0), null otherwise."""
    t = _col(text)
    digits = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    whole = F.coalesce(digits.try_cast("bigint"), F.when(digits.isin("", "+", "-"), F.lit(0).cast("bigint")))
    return F.when(t.rlike(DECIMAL_PATTERN), whole)


def timestamp_or_null(text: str | Column) -> Column:
    """TIMESTAMP_NTZ of exactly ``YYYY-MM-DD HH:MM:SS``; null for other forms or impossible dates."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def is_valid_timestamp(text: str | Column) -> Column:
    """True for exactly ``YYYY-MM-DD HH:MM:SS`` naming a real instant."""
    t = _col(text)
    return t.rlike(TIMESTAMP_PATTERN) & t.try_cast("timestamp_ntz").isNotNull()


def file_month_from_name(file_name: str | Column = "file_name") -> Column:
    """First day of the year-month written after ``yellow_tripdata_`` in a file name."""
    ym = F.regexp_extract(_col(file_name), FILE_MONTH_PATTERN, 1)
    return F.when(ym != "", F.concat(ym, F.lit("-01")).try_cast("date"))
