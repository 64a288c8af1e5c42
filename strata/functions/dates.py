"""Date expressions: mixed-format parsing, calendar parts, keys and month labels.

Parsing tries an ordered list of whole-value patterns and keeps the first that
fits; anything else is null. ``try_to_timestamp`` never raises, so bad text
cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of, trim_ws

# ISO date with an optional time, month-first with slashes, day-first with
# dashes, and the long English form ('March 5, 2023').
MIXED_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd'T'HH:mm:ss",
    "M/d/yyyy",
    "dd-MM-yyyy",
    "MMMM d, yyyy",
)

# The same list without the long English form.
NUMERIC_DATE_FORMATS = MIXED_DATE_FORMATS[:-1]


# Cheap shape checks tried before a format, so that values of another shape
# skip the (slow) failing parse attempt.
_D = r"[0-9]{1,2}"
FORMAT_SHAPES = {
    "yyyy-MM-dd": rf"^[0-9]{{4}}-{_D}-{_D}$",
    "yyyy-MM-dd HH:mm:ss": rf"^[0-9]{{4}}-{_D}-{_D} {_D}:{_D}:{_D}$",
    "yyyy-MM-dd HH:mm": rf"^[0-9]{{4}}-{_D}-{_D} {_D}:{_D}$",
    "yyyy-MM-dd'T'HH:mm:ss": rf"^[0-9]{{4}}-{_D}-{_D}T{_D}:{_D}:{_D}$",
    "M/d/yyyy": rf"^{_D}/{_D}/[0-9]{{4}}$",
    "d/M/yyyy": rf"^{_D}/{_D}/[0-9]{{4}}$",
    "dd-MM-yyyy": rf"^{_D}-{_D}-[0-9]{{4}}$",
    "d-M-yyyy": rf"^{_D}-{_D}-[0-9]{{4}}$",
    "M-d-yyyy": rf"^{_D}-{_D}-[0-9]{{4}}$",
    "MMMM d, yyyy": rf"^[A-Za-z]+ {_D}, [0-9]{{4}}$",
}


def parse_timestamp(c: str | Column, formats: Sequence[str] = MIXED_DATE_FORMATS) -> Column:
    """First format that parses the whole (trimmed) value, else null."""
    v = trim_ws(c)
    tries = []
    for f in formats:
        attempt = F.try_to_timestamp(v, F.lit(f))
        shape = FORMAT_SHAPES.get(f)
        tries.append(F.when(v.rlike(shape), attempt) if shape else attempt)
    return F.coalesce(*tries)


def parse_date(c: str | Column, formats: Sequence[str] = MIXED_DATE_FORMATS) -> Column:
    """Mixed-format text to a date, cut to the day; unparseable text is null."""
    return F.to_date(parse_timestamp(c, formats))


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """Calendar attributes of a date: parts, ISO week, full names, flags."""
    d = col_of(d)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "iso_week": F.weekofyear(d),
        "day_name": F.date_format(d, "EEEE"),
        "month_name": F.date_format(d, "MMMM"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
        "is_month_end": F.last_day(d) == d,
    }


def date_id(d: str | Column) -> Column:
    """yyyyMMdd integer key of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_date_id(year: str | Column) -> Column:
    """Key of 1 January of a bare year (year * 10000 + 101)."""
    return (col_of(year) * 10000 + 101).cast("int")


def month_labels(d: str | Column) -> dict[str, Column]:
    """Month start, 'yyyy-MM' label and unpadded full month name."""
    d = col_of(d)
    return {
        "month_start": F.trunc(d, "month"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "month_name": F.date_format(d, "MMMM"),
    }
