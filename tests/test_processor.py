"""The streaming state machine as a plain function, driven without Spark."""

import random

import pandas as pd

from evlink.streaming.processor import make_event_time_processor, make_processing_time_processor

TYPES = ["TypeA", "TypeB", "TypeC", "TypeD", "TypeE"]
SLOTS = [t.lower() + "_value" for t in TYPES]
TTL_US = 120_000_000
BASE_MS = 1_700_000_000_000


class FakeState:
    """Stand-in for Spark's GroupState."""

    def __init__(self):
        self.value, self.timeout, self.wm, self.timed_out = None, None, 0, False

    def at(self, wm_ms):
        self.wm = wm_ms
        return self

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, v):
        self.value = v

    def remove(self):
        self.value = None

    def getCurrentWatermarkMs(self):
        return self.wm

    @property
    def hasTimedOut(self):
        return self.timed_out

    def getCurrentProcessingTimeMs(self):
        return self.wm

    def setTimeoutTimestamp(self, t):
        self.timeout = t


def _events(*evs):
    rows = [(BASE_MS * 1000 + s * 1_000_000, f"Events-{t}", 0, off, t, f"{t}{s}")
            for off, (t, s) in enumerate(evs)]
    return pd.DataFrame(rows, columns=["ts_us", "topic", "partition", "offset", "event_type", "log"])


def _call(fn, state, pdf=None, timed_out=False):
    state.timed_out = timed_out
    frames = list(fn(("tx",), iter([] if pdf is None else [pdf]), state))
    return pd.concat(frames) if frames else pd.DataFrame(columns=["kind"])


def test_complete_is_emitted_when_the_watermark_passes_the_last_type():
    fn = make_event_time_processor(TYPES, SLOTS, TTL_US)
    st = FakeState()
    out = _call(fn, st.at(0), _events(("TypeA", 0), ("TypeB", 1), ("TypeC", 2), ("TypeD", 3), ("TypeE", 4)))
    assert out.empty
    out = _call(fn, st.at(BASE_MS + 5_000), timed_out=True)
    assert list(out["kind"]) == ["result"] and list(out["status"]) == ["complete"]
    assert list(out[SLOTS].iloc[0]) == ["TypeA0", "TypeB1", "TypeC2", "TypeD3", "TypeE4"]


def test_later_events_of_a_complete_transaction_are_late_on_arrival():
    fn = make_event_time_processor(TYPES, SLOTS, TTL_US)
    st = FakeState()
    _call(fn, st.at(0), _events(("TypeA", 0), ("TypeB", 1), ("TypeC", 2), ("TypeD", 3), ("TypeE", 4)))
    _call(fn, st.at(BASE_MS + 5_000), timed_out=True)
    later = _events(("TypeA", 50))
    later["offset"] = 99
    out = _call(fn, st.at(BASE_MS + 5_000), later)
    assert list(zip(out["kind"], out["reason"])) == [("late", "after_complete")]
    assert st.value[-1] == []


def test_row_behind_an_applied_event_is_dropped():
    fn = make_event_time_processor(TYPES, SLOTS, TTL_US)
    st = FakeState()
    _call(fn, st.at(0), _events(("TypeA", 0), ("TypeB", 10)))
    _call(fn, st.at(BASE_MS + 20_000), timed_out=True)
    early = _events(("TypeC", 5))
    early["offset"] = 7
    out = _call(fn, st.at(BASE_MS + 20_000), early)
    assert list(zip(out["kind"], out["reason"])) == [("dropped", "behind_applied")]


def test_idle_transaction_expires_strictly_after_the_timeout():
    fn = make_event_time_processor(TYPES, SLOTS, TTL_US)
    st = FakeState()
    _call(fn, st.at(0), _events(("TypeA", 0)))
    # Watermark 120.001 s after the event: known through 120 s, so a next event at a gap equal
    # to the timeout is still possible and the transaction stays open.
    assert _call(fn, st.at(BASE_MS + 120_001), timed_out=True).empty
    out = _call(fn, st.at(BASE_MS + 120_002), timed_out=True)
    assert list(out["status"]) == ["expired"]


def test_closed_marker_is_removed_after_retention():
    fn = make_event_time_processor(TYPES, SLOTS, TTL_US, closed_retention_ms=60_000)
    st = FakeState()
    _call(fn, st.at(0), _events(("TypeA", 0)))
    _call(fn, st.at(BASE_MS + 200_000), timed_out=True)
    assert st.exists
    _call(fn, st.at(BASE_MS + 300_000), timed_out=True)
    assert not st.exists


def test_a_group_of_transactions_takes_one_call_and_ends_as_each_alone():
    rng = random.Random(3)
    rows = [(BASE_MS * 1000 + rng.randrange(900) * 1_000_000, f"Events-{t}", 0, i, t, f"log{i}", f"tx{rng.randrange(40)}")
            for i, t in enumerate(rng.choices(TYPES, k=600))]
    events = pd.DataFrame(rows, columns=["ts_us", "topic", "partition", "offset", "event_type", "log", "transaction"])
    marks = [0, BASE_MS + 300_000, BASE_MS + 300_000, BASE_MS + 2_000_000, BASE_MS + 9_000_000]
    for retention in (None, 60_000):
        alone, together = [], []
        fn = make_event_time_processor(TYPES, SLOTS, TTL_US, retention)
        for tx, own in events.groupby("transaction"):
            st = FakeState()
            for i, wm in enumerate(marks):
                new = own.iloc[i::3] if i < 3 else None
                if (new is not None and len(new)) or (st.exists and st.timeout is not None and st.timeout < wm):
                    st.timeout, timed_out = None, new is None or not len(new)
                    for out in fn((tx,), iter([] if timed_out else [new]), _timed(st.at(wm), timed_out)):
                        alone += out.values.tolist()
        fn, st = make_event_time_processor(TYPES, SLOTS, TTL_US, retention, grouped=True), FakeState()
        shares = [pd.concat([own.iloc[i::3] for _, own in events.groupby("transaction")]) for i in range(3)]
        for i, wm in enumerate(marks):
            for out in fn((1,), iter([shares[i]] if i < 3 else []), _timed(st.at(wm), i >= 3)):
                together += out.values.tolist()
        assert len(alone) > 40 and sorted(map(str, alone)) == sorted(map(str, together))
        assert st.exists == (retention is None)


def test_a_busy_transaction_keeps_only_events_that_may_count():
    # 5,000 events of one made-up transaction, in chunks and out of order; the first five complete it.
    rows = [(BASE_MS * 1000 + i * 1_000_000, f"Events-{t}", 0, i, t, f"log{i}", "tx")
            for i, t in enumerate(TYPES * 1000)]
    random.Random(5).shuffle(rows)
    events = pd.DataFrame(rows, columns=["ts_us", "topic", "partition", "offset", "event_type", "log", "transaction"])
    for make, reason in ((make_event_time_processor, "after_complete"), (make_processing_time_processor, "after_close")):
        fn, st = make(TYPES, SLOTS, TTL_US, grouped=True), FakeState()
        chunks = iter([events.iloc[i:i + 500] for i in range(0, 5000, 500)])
        first = list(fn((1,), chunks, _timed(st.at(0), False)))
        late = pd.concat(first).query("kind == 'late'")
        assert sorted(late["offset"]) == list(range(5, 5000)) and set(late["reason"]) == {reason}
        assert len(st.value[0]) < 2_000
        ended = pd.concat([*first, *fn((1,), iter([]), _timed(st.at(BASE_MS + 9_000_000), True))]).query("kind == 'result'")
        assert ended[["status", *SLOTS, "n_events"]].values.tolist() == [["complete", *(f"log{i}" for i in range(5)), 5]]


def _timed(state, timed_out):
    state.timed_out = timed_out
    return state
