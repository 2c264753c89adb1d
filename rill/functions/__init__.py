"""Column expressions shared by the operators.  All are JVM-side built-ins."""

from rill.functions.parse import (
    EVENT_TIME_FORMAT,
    csv_fields,
    field,
    to_event_time,
    to_int32,
)
from rill.functions.text import (
    NON_WORD,
    SPACE,
    decode_utf8,
    encode_value,
    reverse_token,
    split_tokens,
)

__all__ = [
    "EVENT_TIME_FORMAT", "NON_WORD", "SPACE", "csv_fields", "decode_utf8",
    "encode_value", "field", "reverse_token", "split_tokens", "to_event_time",
    "to_int32",
]
