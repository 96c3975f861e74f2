import datetime as dt

from pyspark.sql import functions as F

from evlink.operators import correlate as corr
from evlink.sources.messages import decode_events
from tests.scenarios import (
    AS_OF, MESSAGE_DDL, expected_late_counts, expected_results, scenario_messages,
)


def _events(spark):
    msgs = spark.createDataFrame(scenario_messages(), MESSAGE_DDL)
    return decode_events(msgs, dedupe=False)


def _as_dict(rows):
    out = {}
    for r in rows:
        slots = (r.typea_value, r.typeb_value, r.typec_value, r.typed_value, r.typee_value)
        out[r.transaction] = (r.status, slots, r.n_events,
                              r.last_seen.replace(tzinfo=dt.timezone.utc))
    return out


def test_scenario_table_batch(spark):
    res = corr.correlate(_events(spark), as_of=AS_OF)
    assert _as_dict(res.collect()) == expected_results()


def test_scenario_late_events(spark):
    late = corr.late_events(_events(spark), as_of=AS_OF)
    counts = {r.transaction: r["count"] for r in late.groupBy("transaction").count().collect()}
    # X@100 of 'unknown_type' is not a required type: it is neither accepted nor late, and
    # B@200 after it is late because X does not keep the transaction alive.
    want = {k: v for k, v in expected_late_counts().items() if v}
    assert counts == want
    reasons = {(r.transaction, r.reason) for r in late.collect()}
    assert ("second_full_set", "after_complete") in reasons
    assert ("late_last_type", "after_gap") in reasons
    assert ("tied_times", "after_complete") in reasons


def test_scenario_results_do_not_depend_on_row_order(spark):
    ev = _events(spark)
    a = corr.correlate(ev, as_of=AS_OF)
    b = corr.correlate(ev.orderBy(F.rand(7)).repartition(5), as_of=AS_OF)
    assert sorted(a.collect()) == sorted(b.collect())


def test_default_as_of_is_latest_event(spark):
    res = _as_dict(corr.correlate(_events(spark)).collect())
    # The latest event is B@1000, the same as the explicit as_of.
    assert res == expected_results()


def test_as_of_drops_later_events(spark):
    early = AS_OF - dt.timedelta(seconds=100)
    res = _as_dict(corr.correlate(_events(spark), as_of=early).collect())
    assert "still_open" not in res
    assert res["open_at_boundary"][0] == "pending"
    assert res["omitted"][0] == "expired"
