"""Day/month/year dates as delivered in host_since."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1- or 2-digit day and month, 4-digit year.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def dmy_date(col: Column | str) -> Column:
    """Parse 'd/M/yyyy' text (zero padding optional) into a date; null if not a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def utc_moment(text: str) -> Column:
    """A moment given as text; without an offset of its own it is UTC, whatever the session's time zone."""
    moment = datetime.fromisoformat(text)
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))
