"""Calendar truncation in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_trunc(spark: SparkSession, unit: str, ts: Column) -> Column:
    """Start of the UTC calendar ``unit`` ('month', 'day', ...) holding each instant."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.date_trunc(unit, ts)
    shifted = F.to_utc_timestamp(ts, tz)
    return F.from_utc_timestamp(F.date_trunc(unit, shifted), tz)
