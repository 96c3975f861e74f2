"""evlink: correlate the logs that several services write about one transaction.

Each service writes one typed log per transaction to its own message topic. evlink decodes those
topics, groups the events by transaction and emits one record per transaction: a complete record
once every required type has arrived, or a partial record after a period of inactivity. The same
rules run on tables (DataFrame API) and on live topics (Structured Streaming).
"""

from evlink.spec import CorrelationSpec, DEFAULT_SPEC

__all__ = ["CorrelationSpec", "DEFAULT_SPEC"]
