"""Event-time columns: rendering database clock digits and parsing them back.

The source writes its clock digits followed by a fixed offset label; a reader
parses that label as a real offset.  The label is a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The offset label the source appends to unshifted clock digits.
DEFAULT_OFFSET_LABEL = "-0400"
# Wire form of a time: clock digits with milliseconds, then a four-digit offset.
WIRE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
WIRE_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}[+-][0-9]{4}$"


def format_clock_time(ts: Column, offset_label: str = DEFAULT_OFFSET_LABEL) -> Column:
    """Render a TIMESTAMP_NTZ as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` plus a literal label.

    The digits are not shifted and microseconds are dropped; null stays null.
    """
    digits = ts.cast("timestamp_ntz").cast("string")  # no session zone takes part
    return F.concat(F.translate(F.substring(digits, 1, 19), " ", "T"), F.lit("."),
                    F.rpad(F.substring(digits, 21, 3), 3, "0"), F.lit(offset_label))


def utc_hour(ms: Column) -> Column:
    """The start of the UTC hour of epoch milliseconds, in any session zone."""
    return F.timestamp_millis(F.floor(ms / 3_600_000) * 3_600_000)


def parse_wire_time(text: Column) -> Column:
    """Parse wire text to an instant (TIMESTAMP), applying its offset; null when
    the text is not exactly the wire form or is not a valid date and time."""
    ok = text.rlike(WIRE_REGEX)
    return F.when(ok, F.try_to_timestamp(text, F.lit(WIRE_PATTERN)))


def wire_time_ms(text: Column) -> Column:
    """Epoch milliseconds of wire text, or null when it does not parse."""
    return F.unix_millis(parse_wire_time(text))


def event_ms_or_zero(text: Column) -> Column:
    """Epoch milliseconds, 0 on any failure (the source's extractor behaviour)."""
    return F.coalesce(wire_time_ms(text), F.lit(0).cast("bigint"))


def clock_ms(ts_ntz: Column) -> Column:
    """Epoch milliseconds of TIMESTAMP_NTZ clock digits read as UTC (micros dropped)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              ts_ntz.cast("timestamp_ntz"))
    return F.floor(micros / 1000).cast("bigint")
