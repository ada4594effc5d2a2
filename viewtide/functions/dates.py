"""Date rules: request days, backfill bounds, fact dates and their formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request day: four-digit year, one- or two-digit month and day, dashes.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A backfill bound: ISO day, optionally a 'T' or a space and HH:MM[:SS].
BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def parse_day(text: Column) -> Column:
    """Date of a `YYYY-M-D` string (padded or not); null when malformed or impossible."""
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def readable_date(date_text: Column) -> Column:
    """The fact's date column as a real date, or null when it does not read as one."""
    return parse_day(date_text)


def iso_day(date: Column) -> Column:
    """`YYYY-MM-DD`, the form used in storage keys and reports."""
    return F.date_format(date, "yyyy-MM-dd")


def slashed_day(date: Column) -> Column:
    """`YYYY/MM/DD`, the form used in top-list requests and messages."""
    return F.date_format(date, "yyyy/MM/dd")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp (the session clock is UTC)."""
    return F.to_date(ts)


def resolve_request_day(date_text: Column, requested_at: Column) -> Column:
    """Day an ingest request asks for: its date, or the UTC day before the request."""
    return F.when(
        date_text.isNull() | (date_text == ""), F.date_sub(F.to_date(requested_at), 1)
    ).otherwise(parse_day(date_text))


def parse_bound(text: Column) -> Column:
    """A backfill bound as a UTC date-time, or null when the text is not accepted."""
    spaced = F.regexp_replace(text, "T", " ")
    full = (
        F.when(F.char_length(spaced) == 10, F.concat(spaced, F.lit(" 00:00:00")))
        .when(F.char_length(spaced) == 16, F.concat(spaced, F.lit(":00")))
        .otherwise(spaced)
    )
    return F.when(text.rlike(BOUND_PATTERN), F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss")))


def day_range(start: Column, end: Column) -> Column:
    """Array of days from start to end stepping one day as date-times; empty when reversed."""
    steps = F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    return F.when(start <= end, F.transform(steps, lambda t: F.to_date(t))).otherwise(
        F.array().cast("array<date>")
    )
