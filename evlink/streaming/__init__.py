"""Structured Streaming jobs: the event-time correlator, intake quarantine and their outputs."""
