"""Property tests: the distributed correlator against a row-at-a-time model of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from evlink.operators import correlate as corr
from evlink.spec import CorrelationSpec
from tests.model import TYPES, correlate_model

BASE_US = 1_700_000_000_000_000
TTL_S = 10

event = st.tuples(
    st.sampled_from(["t1", "t2", "t3"]),
    st.sampled_from(list(TYPES) + ["TypeF"]),
    st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
    st.integers(min_value=0, max_value=40),
    st.sampled_from(["Events-X", "Events-Y"]),
    st.integers(min_value=0, max_value=1),
)


def _frame(spark, rows):
    data = [(tx, ty, log, dt.datetime.fromtimestamp((BASE_US + s * 1_000_000) / 1e6, dt.timezone.utc),
             topic, part, i) for i, (tx, ty, log, s, topic, part) in enumerate(rows)]
    return spark.createDataFrame(
        data, "transaction string, event_type string, log string, ts timestamp, topic string, "
              "partition int, offset long")


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=30))
def test_correlate_matches_model(spark, rows):
    spec = CorrelationSpec(ttl=dt.timedelta(seconds=TTL_S), split_width=dt.timedelta(seconds=3))
    df = _frame(spark, rows)
    got = {r.transaction: (r.status, (r.typea_value, r.typeb_value, r.typec_value, r.typed_value,
                                      r.typee_value), r.n_events,
                           int(r.last_seen.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6))
           for r in corr.correlate(df, spec).collect()}
    model_rows = [(tx, ty, log, BASE_US + s * 1_000_000, topic, part, i)
                  for i, (tx, ty, log, s, topic, part) in enumerate(rows)]
    if not any(r[1] in TYPES for r in model_rows):
        assert got == {}
        return
    want, late = correlate_model(model_rows, TTL_S * 1_000_000)
    assert got == want
    got_late = {(r.topic, r.partition, r.offset): r.reason
                for r in corr.late_events(df, spec).collect()}
    assert got_late == late
