"""Timestamp conversions that are independent of the Spark session time zone."""

from __future__ import annotations

import functools
import re
import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_utc_timestamp,
    unix_micros,
    when,
)


@functools.cache
def _zone_names() -> tuple[str, ...]:
    """Return the IANA time zone names Spark can resolve, excluding offsets such as ``+01:00``."""
    zone_id_class = SparkSession.active()._jvm.java.time.ZoneId
    jvm_zone_ids = (
        zone_id_class.getAvailableZoneIds().toString()
        + zone_id_class.SHORT_IDS.keySet().toString()
    )
    return tuple(
        sorted(
            zoneinfo.available_timezones() & set(re.findall(r"[\w/+-]+", jvm_zone_ids))
        )
    )


def is_valid_timezone(column: str) -> Column:
    """Return whether the value is an IANA time zone name; false for null."""
    quoted_names = ", ".join(f"'{name}'" for name in _zone_names())
    return expr(f"coalesce({column} IN ({quoted_names}), false)")


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    micros_per_day = 24 * 3600 * 10**6
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day}))"
    )


def to_local_time(timestamp_col: str, timezone_col: str) -> Column:
    """Convert a timestamp to local time in the given zone, falling back to UTC if it is unknown."""
    local_ts = when(
        is_valid_timezone(timezone_col),
        from_utc_timestamp(timestamp_col, col(timezone_col)),
    )
    since_epoch = unix_micros(coalesce(local_ts, timestamp_col)) * expr(
        "INTERVAL 1 MICROSECOND"
    )
    return expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + since_epoch
