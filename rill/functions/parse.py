"""Strict parsers for delimited fields.

The parsers never fail a job: a value that does not fit gives null, and the
quarantine operators list the lines that were set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The exact textual form of an event time; the calendar check is Spark's
# strict datetime parser (it rejects 2019-09-31, hour 24 and second 60).
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
UNSIGNED_INT = r"^[0-9]+$"
SIGNED_INT = r"^[+-]?[0-9]+$"
# A field after its comma: wholly in double quotes, or up to the next comma.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_event_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (UTC) into a timestamp, null if invalid.

    The text is read as UTC whatever the session's time zone is.
    """
    text = _col(text)
    return F.when(text.rlike(EVENT_TIME_SHAPE),
                  F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                     F.lit(EVENT_TIME_FORMAT + " Z")))


def to_int32(text: Column | str, signed: bool = False, trim: bool = False) -> Column:
    """Parse a decimal integer of 32-bit range, null when it does not fit.

    ``signed`` allows a leading ``+`` or ``-``; ``trim`` strips spaces first.
    Leading zeros are allowed.
    """
    text = _col(text)
    if trim:
        text = F.trim(text)
    shape = SIGNED_INT if signed else UNSIGNED_INT
    return F.when(text.rlike(shape), text.try_cast("int"))


def to_int64(text: Column | str, trim: bool = True) -> Column:
    """Parse an optionally signed decimal integer of 64-bit range, else null."""
    text = _col(text)
    if trim:
        text = F.trim(text)
    return F.when(text.rlike(SIGNED_INT), text.try_cast("bigint"))


def typed_field(text: Column | str, data_type: DataType) -> Column:
    """Convert field text to a declared type; text that does not fit gives null.

    Integers take an optional sign and surrounding spaces, timestamps the
    exact ``yyyy-MM-dd HH:mm:ss`` form, booleans ``true``/``false`` in any
    case; strings are kept as written.
    """
    text = _col(text)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegerType):
        return to_int32(text, signed=True, trim=True)
    if isinstance(data_type, LongType):
        return to_int64(text)
    if isinstance(data_type, TimestampType):
        return to_event_time(text)
    if isinstance(data_type, DoubleType):
        return F.trim(text).try_cast("double")
    if isinstance(data_type, BooleanType):
        low = F.lower(F.trim(text))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return text.try_cast(data_type)


def field(fields: Column | str, i: int) -> Column:
    """Zero-based field ``i`` of an array, null when the array is shorter."""
    return F.get(_col(fields), i)


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line at commas outside double quotes and unquote the fields.

    A field wrapped in double quotes loses them and ``""`` inside it becomes
    one quote mark.  A quote mark inside an unquoted field is ordinary text.
    """
    parts = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(
        parts,
        lambda f: F.when(f.rlike(r'^"[\s\S]*"$') & (F.length(f) >= 2),
                         F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'))
                   .otherwise(f))
