"""Date and time parsing that never fails a job on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c) -> Column:
    """Parse event-time text leniently.

    Only text that starts with ``yyyy-MM-dd`` is parsed; its first 23
    characters (date, time and milliseconds) are cast to a timestamp, so an
    offset or extra digits after the milliseconds are ignored and a bare date
    reads as midnight.  Anything else (bare times, junk, ``''``) gives null.
    """
    text = _col(c)
    head = F.substring(text, 1, 23)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), head.try_cast("timestamp"))


def strict_date(c) -> Column:
    """``yyyy-MM-dd`` text as a date; any other form or an impossible date is null."""
    text = _col(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def path_log_date(c) -> Column:
    """The first run of eight digits in a delivery path, read as ``yyyyMMdd``."""
    digits = F.regexp_extract(_col(c), r"(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def month_number(label) -> Column:
    """Month number of a monthly file label such as ``thang4`` (April)."""
    digits = F.regexp_extract(_col(label), r"^thang(\d{1,2})$", 1)
    return F.when(digits != "", digits.cast("int"))
