"""Helpers for day labels, release dates and epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid dates or any other format."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def label_day(label: Column) -> Column:
    """Convert a ``yyyyMMdd`` day label to days since the Unix epoch, or null if it is invalid."""
    iso_date = F.concat_ws(
        "-", label.substr(1, 4), label.substr(5, 2), label.substr(7, 2)
    )
    return F.when(
        F.length(label) == 8, F.unix_date(parse_date(iso_date)).cast("bigint")
    )


def hour_start(ts: Column) -> Column:
    """Round ``ts`` down to the start of the hour, in epoch seconds."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(SECONDS_PER_HOUR)))
