"""Exchange clock: local time is UTC+7 wall-clock time without a zone.

These expressions assume the session time zone is UTC (see
:func:`tickerflow.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = 7 * 3600


def local_stamp(instant: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """A UTC instant as local wall-clock TIMESTAMP_NTZ, cut to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(instant) + F.lit(offset_seconds)).cast("timestamp_ntz")


def local_to_instant(local: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local wall-clock TIMESTAMP_NTZ as the UTC instant (TIMESTAMP) it names."""
    return F.timestamp_seconds(F.unix_seconds(local.cast("timestamp")) - F.lit(offset_seconds))


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ cut to the hour, staying TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def is_weekday(ts: Column) -> Column:
    """Monday to Friday."""
    return ~F.dayofweek(ts).isin(1, 7)
