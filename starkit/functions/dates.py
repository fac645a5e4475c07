"""Date column expressions: lenient parsing, integer date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkit.functions.text import strip

# Layout of the catalog's day-added text, as in 'March 7, 2019': month name, one space,
# a one- or two-digit day, a comma, one space and a four-digit year.
ADDED_DATE_FORMATS = ("MMMM d, yyyy",)
# There is no year 0000.
ADDED_DATE_LAYOUT = r"^[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}$"


def parse_date(
    c: str | Column, formats: tuple[str, ...] = ADDED_DATE_FORMATS, layout: str | None = ADDED_DATE_LAYOUT
) -> Column:
    """Strip, then parse with the first format that fits; anything unparsable becomes null.

    ``layout`` is a regular expression the stripped text must match first; it keeps the
    parser from accepting near misses such as a two-digit year.
    """
    s = strip(c)
    parsed = F.coalesce(*[F.try_to_date(s, f) for f in formats])
    return F.when(s.rlike(layout), parsed) if layout else parsed


def date_key(d: str | Column) -> Column:
    """The integer yyyymmdd of a date, null for a null date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: str | Column) -> list[Column]:
    """The calendar attributes of a day, in dimension order.

    Week is the ISO-8601 week while Year is the calendar year, and the day of week
    runs from Monday 1 to Sunday 7.
    """
    d = F.col(d) if isinstance(d, str) else d
    return [
        d.alias("Date"),
        date_key(d).alias("DateKey"),
        F.year(d).alias("Year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.weekofyear(d).alias("Week"),
        F.dayofmonth(d).alias("Day"),
        F.date_format(d, "EEEE").alias("Day_Name"),
        (F.weekday(d) + 1).alias("Day_of_Week"),
        (F.weekday(d) >= 5).alias("Is_Weekend"),
    ]
