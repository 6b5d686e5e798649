"""ISO-8601 event times.

Accepted: `yyyy-MM-dd`, then `T` or a space, `HH:mm:ss`, an optional fraction
(digits beyond microseconds are truncated), and an optional zone that is `Z`
or `+hh:mm` / `-hh:mm`; no zone means UTC. Anything else - epoch numbers,
free text, dates without a time - gives null, never an error, so one bad
message cannot stop a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(text: Column) -> Column:
    """Cast ISO-8601 text to a timestamp; null when the text does not conform."""
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_clock(ts: Column) -> Column:
    """'HH:mm:ss' of an instant in UTC, whatever the session time zone; null for null."""
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86_400))
    text = F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        ((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def utc_datetime_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an instant in UTC, whatever the session time zone; null for null."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
    return F.concat(day.cast("string"), F.lit(" "), utc_clock(ts))
