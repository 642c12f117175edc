"""Encodings of page bytes and record fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base64_unbroken(content) -> Column:
    """Standard base64 with '=' padding and no line breaks, whatever the session's chunking setting."""
    return F.regexp_replace(F.base64(_col(content)), r"[\r\n]", "")


def strip_bytes_wrapper(text) -> Column:
    """Text with a surrounding ``b'...'`` wrapper removed; other text is kept as it is."""
    t = _col(text)
    wrapped = t.startswith("b'") & t.endswith("'") & (F.length(t) >= 3)
    return F.when(wrapped, F.substring(t, F.lit(3), F.length(t) - 3)).otherwise(t)


def timestamp_text(ts) -> Column:
    """A timestamp as UTC text 'yyyy-MM-dd HH:mm:ss' plus its fraction without trailing zeros,
    whatever the session's time zone."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone()).cast("string")


def utc_timestamp(text) -> Column:
    """Zone-less text such as 'yyyy-MM-dd HH:mm:ss[.SSS]' read as a UTC time (null when unreadable),
    whatever the session's time zone."""
    return F.from_utc_timestamp(_col(text).try_cast("timestamp"), F.current_timezone())
