"""Column expressions shared by the operators: parsing, keys and words."""

from linetally.functions.access_log import (
    client_key,
    event_time,
    has_request,
    locate_request,
    request_columns,
    request_fields,
    stamp_time,
    utc_day,
    utc_hour_start,
    well_formed_access_line,
    with_located,
)
from linetally.functions.fields import (
    decimal_amount,
    field,
    integer_field,
    java_double_text,
    split_fields,
    strict_date,
)
from linetally.functions.text import normalize_word, token_array

__all__ = [
    "client_key",
    "decimal_amount",
    "event_time",
    "field",
    "has_request",
    "integer_field",
    "java_double_text",
    "locate_request",
    "normalize_word",
    "request_columns",
    "request_fields",
    "split_fields",
    "stamp_time",
    "strict_date",
    "token_array",
    "utc_day",
    "utc_hour_start",
    "well_formed_access_line",
    "with_located",
]
