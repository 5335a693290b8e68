"""Reading ``created_date`` and deriving calendar parts.

The crawler writes local wall-clock text ``HH:mm | dd/MM/yyyy`` without a
zone, or ``N/A``.  Readings are zone-free ``timestamp_ntz`` values built
from the digits, so no session time zone or daylight-saving rule can shift
them.  A text that does not match, or names no real date or time (31/02,
24:00), reads as null and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from asklens.functions.text import strip_outer_space

STRICT_DATE = r"^\d{2}:\d{2} \| \d{2}/\d{2}/\d{4}\z"
LENIENT_DATE = r"^\d{1,2}:\d{1,2} \| \d{1,2}/\d{1,2}/\d{4}\z"


def _from_parts(parts: Column) -> Column:
    n = [F.element_at(parts, i).cast("int") for i in range(1, 6)]
    hour, minute, day, month, year = n
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def created_at(text: Column, lenient: bool = False) -> Column:
    """Wall-clock time of a creation-date text, or null.

    Strict: exactly ``HH:mm | dd/MM/yyyy``.  Lenient: outer white space
    stripped and one- or two-digit hour, minute, day and month allowed.
    """
    if lenient:
        text = strip_outer_space(text)
        pattern = LENIENT_DATE
    else:
        pattern = STRICT_DATE
    return F.when(text.rlike(pattern), _from_parts(F.split(text, r"\D+")))


def calendar_parts(ts: Column) -> list[Column]:
    """``month`` (MM), ``year`` (yyyy) and ``month_year`` (yyyy-MM) strings."""
    return [F.date_format(ts, "MM").alias("month"),
            F.date_format(ts, "yyyy").alias("year"),
            F.date_format(ts, "yyyy-MM").alias("month_year")]


def month_year(ts: Column) -> Column:
    """``yyyy-MM`` of a reading, null when it is null."""
    return F.date_format(ts, "yyyy-MM")
