"""Time expressions: reading the feed's cart time and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cart time as the service sends it: a calendar date, optionally followed by
# 'T' or a space and a clock time with optional fraction, optionally followed
# by a zone suffix ('Z' or +hh:mm / -hh:mm) that is ignored.
FEED_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}:\d{2})?)?$"
)


def parse_feed_time(c) -> Column:
    """Local wall-clock time of a feed timestamp text as ``timestamp_ntz``.

    The zone suffix is dropped, not applied; date-only text is midnight;
    null, empty, malformed or impossible dates give null."""
    text = F.col(c) if isinstance(c, str) else c
    matched = text.rlike(FEED_TIME_PATTERN)
    day = F.regexp_extract(text, FEED_TIME_PATTERN, 1)
    clock = F.regexp_extract(text, FEED_TIME_PATTERN, 2)
    local = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    # A time without zone is read from the whole text; only zones that don't exist need them cut off.
    return F.when(matched, F.coalesce(text.try_cast("timestamp_ntz"), local.try_cast("timestamp_ntz")))


def is_weekend(d) -> Column:
    """True for Saturday and Sunday (ISO weekday 6 or 7)."""
    day = F.col(d) if isinstance(d, str) else d
    return (F.weekday(day) + 1).isin(6, 7)


def calendar_parts(d) -> dict[str, Column]:
    """Calendar attributes of a date, typed as in the date dimension."""
    day = F.col(d) if isinstance(d, str) else d
    return {
        "day": F.dayofmonth(day).cast("smallint"),
        "month": F.month(day).cast("smallint"),
        "year": F.year(day).cast("smallint"),
        "quarter": F.quarter(day).cast("smallint"),
        "is_weekend": is_weekend(day),
    }


def instant(value) -> Column:
    """A ``datetime`` as a literal without zone. A plain literal would be zoned and
    shift with the time zone of the machine when compared with feed times."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one time without zone to another, with their fraction. Times are
    subtracted as they are, so no session's time zone can change the result."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def date_key(d) -> Column:
    """Year, month and day as one number, such as 20260105."""
    day = F.col(d) if isinstance(d, str) else d
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
