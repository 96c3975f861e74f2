"""Wire format, publishing round trip and idempotent stores."""

import json

from pyspark.sql import functions as F

from evlink.operators import correlate as corr
from evlink.operators import wire
from evlink.operators.persist import upsert_first_write
from evlink.sources.messages import decode_events
from tests.scenarios import AS_OF, MESSAGE_DDL, scenario_messages


def _events(spark):
    return decode_events(spark.createDataFrame(scenario_messages(), MESSAGE_DDL), dedupe=False)


def test_envelope_absent_and_null_slots(spark):
    detail = corr.correlate_detail(_events(spark), as_of=AS_OF)
    msgs = {json.loads(r.key): (r.topic, json.loads(r.value))
            for r in wire.encode_records(detail).collect()}
    topic, v = msgs["omitted"]
    assert topic == "Events_Expired" and v["completed"] is True
    assert "events-typec_value" not in v and v["events-typea_value"] == "A0"
    assert v["timestamp"] == "2024-01-01T00:00:15.000000"
    topic, v = msgs["null_log"]
    assert topic == "Events_Aggregated" and v["events-typec_value"] is None
    assert "still_open" not in msgs


def test_publish_round_trip(spark):
    ev = _events(spark)
    pub = wire.publish_by_type(ev)
    as_records = pub.select(F.col("key").cast("binary").alias("key"),
                            F.col("value").cast("binary").alias("value"), "topic",
                            F.col("src_partition").alias("partition"),
                            F.col("src_offset").alias("offset"),
                            F.current_timestamp().alias("timestamp"))
    back = decode_events(as_records, dedupe=False).select("transaction", "event_type", "log")
    key = lambda r: (r.transaction, r.event_type, r.log or "")
    assert sorted(back.collect(), key=key) == sorted(
        ev.select("transaction", "event_type", "log").collect(), key=key)


def test_upsert_keeps_first_write(spark, scratch):
    path = f"{scratch}/store"
    a = spark.createDataFrame([("t1", "complete", 1), ("t2", "expired", 1)], "transaction string, status string, v int")
    b = spark.createDataFrame([("t1", "expired", 2), ("t3", "complete", 2)], "transaction string, status string, v int")
    upsert_first_write(a, path)
    upsert_first_write(a, path)
    upsert_first_write(b, path)
    got = sorted((r.transaction, r.status, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("t1", "complete", 1), ("t2", "expired", 1), ("t3", "complete", 2)]
