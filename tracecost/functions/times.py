"""ISO 8601 span times as instants, UTC days and uniform export text.

Every helper here is independent of the session time zone: parsing honours
the offset written in the text (text without one is read as UTC), days are
taken from the instant's microseconds since the epoch, and export text is
assembled from those microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of the ISO 8601 date-times accepted in span and session text.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
HAS_FRACTION = r":\d{2}\.\d+"
UTC_OFFSET = r"(Z|\+00:00)$"

MICROS_PER_DAY = 86_400_000_000


def parse_iso(text: Column) -> Column:
    """Instant of an ISO 8601 text, honouring its offset; NULL when invalid.

    Calendar errors such as hour 24 or day 32 give NULL rather than an error,
    which matters because ANSI mode is on.
    """
    with_zone = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(with_zone))


def is_valid_iso_with_offset(text: Column) -> Column:
    """True for a calendar-valid ISO 8601 date-time that carries an offset."""
    return F.coalesce(text.rlike(ISO_WITH_OFFSET) & F.try_to_timestamp(text).isNotNull(), F.lit(False))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff+00:00' for an instant; NULL stays NULL."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    of_day = micros - day * F.lit(MICROS_PER_DAY)
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
            F.format_string(
                "T%02d:%02d:%02d.%06d+00:00",
                (of_day / 3_600_000_000).cast("long"),
                (of_day % 3_600_000_000 / 60_000_000).cast("long"),
                (of_day % 60_000_000 / 1_000_000).cast("long"),
                of_day % 1_000_000,
            ),
        ),
    )


def add_micros(ts: Column, micros: Column) -> Column:
    """Instant moved by a whole number of microseconds (negative moves earlier)."""
    return F.timestamp_add("MICROSECOND", micros, ts)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
