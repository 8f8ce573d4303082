"""Time-of-day column functions for payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleaning import strip_ws

# H or HH hours 0-23, MM minutes, optional SS seconds.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?$"

DAY_START = 21600  # 06:00 in seconds after midnight
DAY_END = 64800  # 18:00


def clock_to_seconds(c: Column | str) -> Column:
    """``H:MM`` or ``HH:MM:SS`` text to seconds after midnight; anything else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = strip_ws(c)
    h = F.regexp_extract(t, CLOCK_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, CLOCK_PATTERN, 2).cast("int")
    s = F.coalesce(F.nullif(F.regexp_extract(t, CLOCK_PATTERN, 3), F.lit("")).cast("int"), F.lit(0))
    return F.when(t.rlike(CLOCK_PATTERN), h * 3600 + m * 60 + s).cast("int")


def daytime_flag(seconds: Column | str, wrap: bool = False) -> Column:
    """1 when 06:00 <= t <= 18:00 (inclusive), 0 otherwise, null for null.

    Without ``wrap`` the value is used as given, so seconds past one day are
    never daytime; with ``wrap`` it is first taken modulo one day.
    """
    t = F.col(seconds) if isinstance(seconds, str) else seconds
    if wrap:
        t = F.pmod(t, F.lit(86400))
    return F.when(t.isNull(), F.lit(None)).when(t.between(DAY_START, DAY_END), F.lit(1)).otherwise(F.lit(0)).cast("int")
