"""The settings every correlation operator shares."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# The five event types a complete record needs, in slot order, and the topic naming rule:
# type TypeA is read from topic "Events-TypeA" and fills the slot "typea_value".
REQUIRED_TYPES = ("TypeA", "TypeB", "TypeC", "TypeD", "TypeE")
TOPIC_PREFIX = "Events-"
# Output topics of the correlator: complete records and partial (expired) records.
COMPLETE_TOPIC = "Events_Aggregated"
EXPIRED_TOPIC = "Events_Expired"

STATUS_COMPLETE = "complete"
STATUS_EXPIRED = "expired"
STATUS_PENDING = "pending"


@dataclass(frozen=True)
class CorrelationSpec:
    """What makes a transaction complete and when it expires.

    types: event types a complete record needs; other types are ignored.
    ttl: inactivity timeout. A gap between consecutive events longer than this closes the
        transaction; a gap exactly equal to it does not.
    topic_prefix: input topic of type ``t`` is ``topic_prefix + t``.
    split_width: width of the event-time buckets that split one transaction's events over
        several tasks. Must not exceed ``ttl``; defaults to ``ttl``.
    """

    types: tuple[str, ...] = REQUIRED_TYPES
    ttl: timedelta = timedelta(minutes=2)
    topic_prefix: str = TOPIC_PREFIX
    split_width: timedelta | None = None

    def __post_init__(self):
        if not self.types:
            raise ValueError("at least one required type is needed")
        if len(set(self.types)) != len(self.types):
            raise ValueError("required types must be distinct")
        if len(self.types) > 62:
            raise ValueError("at most 62 required types are supported")
        if self.ttl <= timedelta(0):
            raise ValueError("ttl must be positive")
        if self.split_width is not None and not (timedelta(0) < self.split_width <= self.ttl):
            raise ValueError("split_width must be positive and at most ttl")

    @property
    def ttl_us(self) -> int:
        return _micros(self.ttl)

    @property
    def split_us(self) -> int:
        return _micros(self.split_width or self.ttl)

    @property
    def topics(self) -> tuple[str, ...]:
        return tuple(self.topic_prefix + t for t in self.types)

    @property
    def full_mask(self) -> int:
        return (1 << len(self.types)) - 1

    def slot(self, event_type: str) -> str:
        """Result column holding the payload of ``event_type``."""
        return f"{event_type.lower()}_value"

    @property
    def slots(self) -> tuple[str, ...]:
        return tuple(self.slot(t) for t in self.types)

    def wire_slot(self, event_type: str) -> str:
        """Field name of a slot in the correlator's output messages."""
        return f"{self.topic_prefix.lower()}{event_type.lower()}_value"

    def with_ttl(self, ttl: timedelta) -> "CorrelationSpec":
        return CorrelationSpec(self.types, ttl, self.topic_prefix, None)


def _micros(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


DEFAULT_SPEC = CorrelationSpec()
