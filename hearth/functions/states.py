"""Expressions over device state text, ids and times."""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# State texts that mean "no reading": they become 0 for numeric sensors and
# 'off' for every other device. NULL is treated the same way.
MISSING_STATES = ("", "unknown", "unavailable")

# The one state that labels an actuator row positive.
ON_STATE = "on"

# The last '_' token that marks a numeric (illuminance) sensor id.
NUMERIC_SUFFIXES = ("lux",)

# A finite decimal number as written in a state: optional sign, digits with an
# optional fraction (or a bare fraction). No exponent, spaces, 'nan' or 'inf'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_numeric_id(entity_id: Column, suffixes: tuple[str, ...] = NUMERIC_SUFFIXES) -> Column:
    """True when the text after the id's last '_' is one of ``suffixes``."""
    return (F.instr(entity_id, "_") > 0) & F.substring_index(entity_id, "_", -1).isin(*suffixes)


def is_missing(state: Column) -> Column:
    return state.isNull() | state.isin(*MISSING_STATES)


def normalized_state(state: Column, is_numeric: Column) -> Column:
    """'0' for a missing numeric reading, 'off' for any other missing state."""
    return F.when(is_missing(state), F.when(is_numeric, F.lit("0")).otherwise(F.lit("off"))).otherwise(state)


def decimal_value(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


@lru_cache(maxsize=65_536)
def decimal_number(text: str | None) -> float:
    """The same for one state outside a column expression; 0 if it is no finite decimal number."""
    return float(text) if text is not None and re.match(DECIMAL_PATTERN.replace("$", r"\Z"), text) else 0.0


def int8_wrapped(text: Column) -> Column:
    """Signed 8-bit wrap of integer text: ((x + 128) mod 256) - 128; NULL otherwise."""
    x = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("decimal(38,0)"))
    return (F.pmod(x + F.lit(128), F.lit(256)) - F.lit(128)).cast("tinyint")


def binary_label(state: Column) -> Column:
    """1 for exactly 'on', else 0 (NULL included)."""
    return F.when(state == F.lit(ON_STATE), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp rounded to the microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("long"))


def utc_date(ts: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_from_epoch(seconds: Column) -> Column:
    """Hour 0-23 in UTC; fractions never round into the next hour."""
    return F.pmod(F.floor(seconds / F.lit(3600)), F.lit(24)).cast("int")


def utc_weekday_from_epoch(seconds: Column) -> Column:
    """Weekday in UTC with Monday 0 (1970-01-01 was a Thursday, weekday 3)."""
    return F.pmod(F.floor(seconds / F.lit(86400)) + F.lit(3), F.lit(7)).cast("int")


def hour_of(ts: Column, tz: str = "UTC") -> Column:
    """Hour 0-23 of a timestamp read in ``tz``."""
    if tz.upper() == "UTC":
        return utc_hour_from_epoch(F.unix_micros(ts) / F.lit(1_000_000))
    return F.hour(F.from_utc_timestamp(ts, tz))


def weekday_of(ts: Column, tz: str = "UTC") -> Column:
    """Weekday of a timestamp read in ``tz``, Monday 0 ... Sunday 6."""
    if tz.upper() == "UTC":
        return utc_weekday_from_epoch(F.unix_micros(ts) / F.lit(1_000_000))
    return F.weekday(F.from_utc_timestamp(ts, tz))


# ISO-8601 event time with a numeric offset or 'Z' and an optional fraction of
# up to six digits, e.g. 2024-03-04T05:45:19.123+05:30.
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with offset to the UTC instant; anything else gives NULL.

    Computed from the written fields alone, so the session time zone plays no part.
    """
    ok = text.rlike(ISO_PATTERN)
    day = F.regexp_extract(text, ISO_PATTERN, 1).try_cast("date")
    hh = F.regexp_extract(text, ISO_PATTERN, 2).try_cast("long")
    mm = F.regexp_extract(text, ISO_PATTERN, 3).try_cast("long")
    ss = F.regexp_extract(text, ISO_PATTERN, 4).try_cast("long")
    frac = F.regexp_extract(text, ISO_PATTERN, 5)
    zone = F.regexp_extract(text, ISO_PATTERN, 6)
    offset_sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(zone == "Z", F.lit(0)).otherwise(
        offset_sign
        * (F.substring(zone, 2, 2).try_cast("long") * 60 + F.substring(zone, 5, 2).try_cast("long"))
    )
    frac_micros = F.when(frac == "", F.lit(0)).otherwise(
        F.rpad(F.substring(frac, 2, 6), 6, "0").try_cast("long")
    )
    days = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86400 + hh * 3600 + mm * 60 + ss - offset_minutes * 60
    valid = ok & day.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60)
    return F.when(valid, F.timestamp_micros(seconds * F.lit(1_000_000) + frac_micros))


def local_hour_of_iso(text: Column) -> Column:
    """The hour written in ISO-8601 text itself, before any conversion."""
    return F.when(text.rlike(ISO_PATTERN), F.regexp_extract(text, ISO_PATTERN, 2).cast("int"))
