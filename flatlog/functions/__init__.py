"""Column-level functions: JSON typing, keys, dates and text."""

from flatlog.functions.json import (
    body_failure,
    finish,
    is_json_object,
    parse_body,
    parse_failed,
    parse_json,
    prune_schema,
    read_typed,
    wire_type,
)
from flatlog.functions.scalars import (
    date_from_parts,
    element_key,
    epoch_millis,
    message_element_key,
    to_json_text,
    unix_millis,
    utc_date,
)

__all__ = [
    "body_failure", "date_from_parts", "element_key", "epoch_millis", "finish", "is_json_object",
    "message_element_key", "parse_body", "parse_failed", "parse_json", "prune_schema", "read_typed",
    "to_json_text", "unix_millis", "utc_date", "wire_type",
]
