"""Column expressions shared by the operators: payload parsing, ids and time."""

from evlink.functions.payload import (
    json_field_kind, json_text, parse_payload, payload_verdict, utf8,
)
from evlink.functions.ids import base_transaction, canonical_transaction, quoted_key
from evlink.functions.timecols import micros, hour_of, wire_timestamp, order_key

__all__ = [
    "json_field_kind", "json_text", "parse_payload", "payload_verdict", "utf8",
    "base_transaction", "canonical_transaction", "quoted_key",
    "micros", "hour_of", "wire_timestamp", "order_key",
]
