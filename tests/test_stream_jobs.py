"""The streaming jobs over a whole data folder against their batch counterparts."""

from evlink.plans import audits, correlation, downstream, streams
from tests.conftest import data_dir


def _same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_jobs_equal_batch_jobs(spark):
    root = data_dir("sf0.001")
    closed = "status <> 'pending'"
    assert streams.stream_dropped_by_watermark(spark, root).count() == 0
    _same(streams.correlate_message_stream(spark, root),
          correlation.correlate_messages(spark, root).where(closed))
    _same(streams.stream_persist(spark, root), correlation.correlate_messages(spark, root).where(closed))
    _same(streams.stream_late_events(spark, root), correlation.late_events(spark, root))
    _same(streams.stream_hourly_outcomes(spark, root), audits.hourly_outcomes(spark, root).where(closed))
    _same(streams.stream_enrich(spark, root), downstream.enrich_results(spark, root).where(closed))
    rejects = (correlation.validate_messages(spark, root)
               .where("verdict NOT IN ('ok', 'unknown_topic')").select("topic", "partition", "offset", "verdict"))
    _same(streams.stream_validate_quarantine(spark, root).select(*rejects.columns), rejects)
    assert streams.stream_consumer_progress(spark, root).count() > 0
