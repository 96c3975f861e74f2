"""Readers for message topics and the tables around them."""

from evlink.sources.messages import (
    MESSAGE_SCHEMA, EVENT_COLUMNS, read_messages, read_typed_topics, distinct_records,
    decode_events, decoded_with_verdict, validate_messages, union_sources,
)

__all__ = [
    "MESSAGE_SCHEMA", "EVENT_COLUMNS", "read_messages", "read_typed_topics", "distinct_records",
    "decode_events", "decoded_with_verdict", "validate_messages", "union_sources",
]
