"""Points in time that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_time(text: str) -> Column:
    """The time ``YYYY-MM-DD HH:MM:SS`` in UTC, as a timestamp."""
    return F.lit(f"{text} UTC").cast("timestamp")
