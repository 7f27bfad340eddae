"""Timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    unix_seconds,
    year,
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return lit(timestamp.isoformat()).cast("timestamp")


def utc_midnight(date_col: str) -> Column:
    """Convert a date column to the timestamp of midnight UTC on that date."""
    return expr(f"timestamp_seconds(unix_date({date_col}) * 86400L)")


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as a yyyyMM integer, e.g. 202407."""
    utc_date = date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
    return year(utc_date) * 100 + month(utc_date)
