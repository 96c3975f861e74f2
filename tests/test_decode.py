import json

from evlink.sources.messages import decode_events, validate_messages

DDL = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _msgs(spark, values, topic="Events-TypeA"):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    rows = [(None, v.encode() if isinstance(v, str) else v, topic, 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, DDL)


def test_payload_cases(spark):
    values = [
        '{"transaction":"t1","log":"ok"}',
        '{"transaction":"t1","log":null}',
        '{"transaction":"t1","log":{"x":1}}',
        '{"log":"no key"}',
        '{bad',
        '{"transaction":7,"log":"number id"}',
        '{"transaction":"","log":"empty id"}',
        '[{"transaction":"t1"}]',
        '{"transaction":null}',
        '{"log":"truncated","transaction":"t1"',
        None,
        '{"transaction":" T1 \\u00e9","log":42}',
    ]
    ev = decode_events(_msgs(spark, values)).orderBy("offset").collect()
    got = [(r.offset, r.transaction, r.log) for r in ev]
    assert got == [(0, "t1", "ok"), (1, "t1", None), (2, "t1", '{"x":1}'), (11, " T1 é", "42")]
    assert all(r.event_type == "TypeA" for r in ev)


def test_verdicts(spark):
    values = ['{"transaction":"t1"}', None, "{bad", '"str"', '{"log":1}', '{"transaction":null}',
              '{"transaction":5}', '{"transaction":""}']
    v = {r.offset: r.verdict for r in validate_messages(_msgs(spark, values)).collect()}
    assert v == {0: "ok", 1: "tombstone", 2: "malformed", 3: "malformed", 4: "no_transaction",
                 5: "no_transaction", 6: "bad_transaction", 7: "bad_transaction"}


def test_unknown_topic_and_copies(spark):
    m = _msgs(spark, ['{"transaction":"t1"}'], topic="Events-TypeF")
    m = m.unionByName(m)
    v = validate_messages(m).collect()
    assert [(r.verdict, r.n_copies) for r in v] == [("unknown_topic", 2)]
    assert decode_events(m).count() == 0


def test_exact_copies_decode_once(spark):
    m = _msgs(spark, [json.dumps({"transaction": "t1", "log": "x"})])
    assert decode_events(m.unionByName(m)).count() == 1


def test_union_sources_keeps_duplicates_and_sets_topics(spark):
    from evlink.sources.messages import union_sources
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    ddl = "key binary, value binary, partition int, offset long, timestamp timestamp, timestampType int"
    a = spark.createDataFrame([(None, b'{"transaction":"t1","log":"a"}', 0, 1, ts, 0)], ddl)
    b = spark.createDataFrame([(None, b'{"transaction":"t1","log":"b"}', 0, 1, ts, 0)], ddl)
    merged = union_sources({"TypeA": a, "TypeB": b, "TypeC": b})
    assert merged.count() == 3
    ev = decode_events(merged, dedupe=False)
    assert sorted(r.event_type for r in ev.collect()) == ["TypeA", "TypeB", "TypeC"]


def test_payload_text_is_kept_and_checked_exactly(spark):
    logs = ["12.10", "1e2", "123456789012345678901.50", '{"a" : "\\u00e9\\"}", "b":[1, {"log": 2}]}', "[1,  2]", "true"]
    values = [('{"x":{"log":0}, "log" : %s , "transaction":"t"}' % v).encode() for v in logs]
    rows = decode_events(_msgs(spark, values)).orderBy("offset").collect()
    assert [r.log for r in rows] == logs
    good = b'{"log":"a","transaction":"t"}'
    bad = [good + b" x", good + b"}", good + good, good + b",0", b'{"log":"\xff","transaction":"t"}',
           b'{"log":1,"log":2,"transaction":"t"}']  # a repeated key is not valid JSON here
    got = {r.offset: r.verdict for r in validate_messages(_msgs(spark, bad + [good + b" \n"])).collect()}
    assert [got[o] for o in sorted(got)] == ["malformed"] * len(bad) + ["ok"]


def test_decoded_events_can_be_compared_as_sets(spark):
    events = decode_events(_msgs(spark, ['{"transaction": "t", "log": "x"}'] * 2))
    assert events.exceptAll(events).count() == 0
