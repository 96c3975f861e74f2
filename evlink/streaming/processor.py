"""The correlator's per-transaction state machine for ``applyInPandasWithState``.

``make_event_time_processor`` returns the function Spark calls once per key and micro-batch (and again
when the key's event-time timer fires). It is built as a closure over plain values so that it ships
to the Python workers by value.

A key is one transaction or, with ``grouped``, a group of them. A call costs Spark and pandas a
millisecond or more however few rows it brings, so a stream of many small transactions is keyed by
group: the rules are the same, and each transaction keeps a state and a timer of its own in the group's.

Event-time rules, with watermark ``W`` (ms): no future row has a time before ``W``.

``W`` is Spark's watermark: the latest event time seen in earlier batches, minus the lateness
allowed. Every row reaches this function, however old, which places it or reports it.

* New rows are buffered. Buffered events earlier than ``W`` can no longer be preceded by a
  future row, so they are applied in (ts, topic, partition, offset) order, with the batch rules:
  a gap longer than the timeout closes the transaction as expired, and the event that covers
  the last required type closes it as complete. Events after the close are late.
* An open transaction expires when ``W - 1 ms - last_seen`` exceeds the timeout: any later event
  is then at least that far away.
* A row that sorts before an event already applied, or that would have kept alive a transaction
  already expired by the timer, cannot be placed: it is reported as dropped. Copies of an
  applied record are reported the same way.
* An event that sorts after events of every type can never be accepted, whatever else arrives:
  they complete the transaction, or a gap before them has closed it. It is reported as late on
  arrival and never buffered, so the state of a busy transaction stays small.
* The timer is set to the earliest buffered event, or to the expiry time when nothing is
  buffered. A closed transaction keeps a small marker (no payloads) so it is never emitted
  again; with ``closed_retention_ms`` the marker is removed after that long.

Output rows carry ``kind``: 'result' (a closed record), 'late' (an event after the close) or
'dropped' (a row that arrived too late to place).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pandas as pd

KIND_RESULT = "result"
KIND_LATE = "late"
KIND_DROPPED = "dropped"

# State: 0 open, 1 complete, 2 expired after a gap event, 3 expired by the timer.
OPEN, COMPLETE, EXPIRED_GAP, EXPIRED_TIMER = 0, 1, 2, 3
OUTPUT_ROWS = 10_000  # of a group are handed on at once
BUSY_EVENTS = 2_000  # of one transaction in a micro-batch, before late ones are looked for
GROUP_STATE_DDL = "members binary"  # the group's transactions, see ``open_transactions``
OPEN_DDL = ("transaction string, n_applied long, last_seen_us long, buffered array<struct<ts_us:long,"
            "topic:string,partition:int,offset:long,event_type:string>>")


def output_ddl(slot_names: list[str]) -> str:
    slots = ", ".join(f"{s} string" for s in slot_names)
    return ("kind string, transaction string, status string, "
            f"{slots}, n_events long, last_seen_us long, topic string, partition int, "
            "offset long, event_type string, ts_us long, reason string")


def open_transactions() -> Callable:
    """A function for ``mapInPandas`` from group states (column ``members``) in event time to their open
    transactions (``OPEN_DDL``)."""
    columns = ["transaction", "n_applied", "last_seen_us", "buffered"]

    def rows(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["ts_us", "topic", "partition", "offset", "event_type"]
        for pdf in pdfs:
            for members in pdf["members"]:
                found = [(tx, v[3], v[5], [dict(zip(names, b)) for b in v[-1]])
                         for tx, (_, v) in pickle.loads(members).items() if v[0] == OPEN]
                yield pd.DataFrame(found, columns=columns).astype({"last_seen_us": "Int64"})

    return rows


def _keyed(step: Callable, types: list[str], slot_names: list[str], grouped: bool, event_time: bool) -> Callable:
    """The function for ``applyInPandasWithState`` from ``step(transaction, events, state, out)``, which
    takes one transaction's new events and adds its output rows to ``out``.

    A group's state is one pickled value: Spark converts nested rows field by field, which took most
    of the time."""
    late_reason = "after_complete" if event_time else "after_close"
    out_cols = (["kind", "transaction", "status"] + list(slot_names)
                + ["n_events", "last_seen_us", "topic", "partition", "offset", "event_type",
                   "ts_us", "reason"])

    # Output rows as one object block; the declared output schema types them, so pandas'
    # per-column inference (the slow part of building small frames) is skipped. Defined here,
    # like the rest of the function, so that it ships to the Python workers by value.
    def frame(rows: list) -> pd.DataFrame:
        block = np.empty((len(rows), len(out_cols)), dtype=object)
        block[:] = rows
        return pd.DataFrame(block, columns=out_cols, copy=False)

    def events_of(pdf: pd.DataFrame) -> Iterator[tuple]:
        return zip(pdf["ts_us"].tolist(), pdf["topic"].tolist(), pdf["partition"].tolist(),
                   pdf["offset"].tolist(), pdf["event_type"].tolist(), pdf["log"].tolist())

    class Member:
        """One transaction's part of its group's state, used like Spark's ``GroupState``."""

        __slots__ = ("get", "timer", "now", "hasTimedOut")

        def __init__(self, value: tuple | None, now: int, timed_out: bool):
            self.get, self.timer, self.now, self.hasTimedOut = value, None, now, timed_out

        @property
        def exists(self) -> bool:
            return self.get is not None

        def update(self, value: tuple) -> None:
            self.get = value

        def remove(self) -> None:
            self.get = None

        def getCurrentWatermarkMs(self) -> int:
            return self.now

        def setTimeoutTimestamp(self, at_ms: int) -> None:
            self.timer = at_ms

        def setTimeoutDuration(self, ms: int) -> None:
            self.timer = self.now + ms

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        out = []
        step(key[0], [e for pdf in pdfs for e in events_of(pdf)], state, out)
        if out:
            yield frame(out)

    def without_late(tx: str, events: list[tuple], out: list) -> list[tuple]:
        """The events up to the one that covers every type. Those after it are late."""
        first: dict[str, tuple] = {}
        for e in events:
            if e[4] not in first or e[:4] < first[e[4]]:
                first[e[4]] = e[:4]
        if len(first) < len(types):
            return events
        cover, kept = max(first.values()), []
        for e in events:
            if e[:4] <= cover:
                kept.append(e)
            else:
                out.append([KIND_LATE, tx, None] + [None] * len(types)
                           + [None, None, e[1], e[2], e[3], e[4], e[0], late_reason])
        return kept

    def process_group(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs() if event_time else state.getCurrentProcessingTimeMs()
        members = pickle.loads(state.get[0]) if state.exists else {}
        events: dict[str, list] = {}
        limits: dict[str, int] = {}
        out = []
        for pdf in pdfs:
            for tx, e in zip(pdf["transaction"].tolist(), events_of(pdf)):
                events.setdefault(tx, []).append(e)
            # A busy transaction's events are never held all at once.
            for tx in [tx for tx, es in events.items() if len(es) > limits.get(tx, BUSY_EVENTS)]:
                events[tx] = without_late(tx, events[tx], out)
                limits[tx] = max(BUSY_EVENTS, 2 * len(events[tx]))
            if len(out) >= OUTPUT_ROWS:
                yield frame(out)
                out = []
        due = [tx for tx, m in members.items() if m[0] is not None and m[0] < now and tx not in events]
        for tx in [*events, *due]:
            before = members.get(tx)
            member = Member(before and before[1], now, tx not in events)
            step(tx, events.pop(tx, []), member, out)
            if member.exists:
                members[tx] = (member.timer, member.get)
            else:
                members.pop(tx, None)
            if len(out) >= OUTPUT_ROWS:
                yield frame(out)
                out = []
        if members:
            state.update((pickle.dumps(members, protocol=5),))
            timers = [m[0] for m in members.values() if m[0] is not None]
            if timers and event_time:
                state.setTimeoutTimestamp(max(min(timers), now, 1))
            elif timers:
                state.setTimeoutDuration(max(min(timers) - now, 1))
        elif state.exists:
            state.remove()
        if out:
            yield frame(out)

    return process_group if grouped else process


def make_event_time_processor(types: list[str], slot_names: list[str], ttl_us: int,
                              closed_retention_ms: int | None = None, grouped: bool = False):
    """The function for ``applyInPandasWithState`` in event time."""
    type_bit = {t: 1 << i for i, t in enumerate(types)}
    full = (1 << len(types)) - 1
    n_types = len(types)
    order, record = itemgetter(0, 1, 2, 3), itemgetter(1, 2, 3)

    def result_row(tx, st, status):
        return [KIND_RESULT, tx, status] + list(st["slots"]) + [
            st["n_events"], st["last_us"], None, None, None, None, None, None]

    def event_row(kind, tx, e, reason):
        return [kind, tx, None] + [None] * n_types + [
            None, None, e[1], e[2], e[3], e[4], e[0], reason]

    def load(state):
        if not state.exists:
            return {"phase": OPEN, "seen": 0, "acc": 0, "n_events": 0, "first_us": None,
                    "last_us": None, "p": None, "closed_at_ms": None,
                    "slots": [None] * n_types, "buf": []}
        v = state.get
        p = None if v[6] is None else (v[6], v[7], v[8], v[9])
        buf = list(v[11 + n_types])
        return {"phase": v[0], "seen": v[1], "acc": v[2], "n_events": v[3], "first_us": v[4],
                "last_us": v[5], "p": p, "closed_at_ms": v[10],
                "slots": list(v[11:11 + n_types]), "buf": buf}

    def save(state, st):
        p = st["p"] or (None, None, None, None)
        state.update((st["phase"], st["seen"], st["acc"], st["n_events"], st["first_us"],
                      st["last_us"], p[0], p[1], p[2], p[3], st["closed_at_ms"],
                      *st["slots"], st["buf"]))

    def step(tx: str, events: list[tuple], state, out: list) -> None:
        st = load(state)
        wm_ms = state.getCurrentWatermarkMs()
        w_us = wm_ms * 1000 if wm_ms > 0 else None
        if state.hasTimedOut and st["phase"] != OPEN and not st["buf"] \
                and closed_retention_ms is not None:
            state.remove()
            return
        if not state.exists:
            st["buf"] = events
        for e in events if state.exists else ():
            k = e[:4]
            if st["p"] is not None and k <= st["p"]:
                out.append(event_row(KIND_DROPPED, tx, e, "behind_applied"))
            elif st["phase"] == EXPIRED_TIMER and e[0] - st["last_us"] <= ttl_us:
                out.append(event_row(KIND_DROPPED, tx, e, "after_expiry"))
            elif st["phase"] != OPEN and st["seen"] == full and not st["buf"]:
                # Closed with every type seen: any later event is late for the same reason
                # whatever its order, so it is reported now instead of being buffered.
                # This keeps the state of a busy closed transaction small.
                out.append(event_row(KIND_LATE, tx, e, "after_complete"))
            else:
                st["buf"].append(e)
        if events and st["buf"]:  # without new events, the buffer is in order already
            first: dict[tuple, tuple] = {}
            for b in sorted(st["buf"], key=order):
                first.setdefault(record(b), b)
            uniq = list(first.values())
            seen = st["seen"]
            for i, e in enumerate(uniq):
                if seen == full:
                    out.extend(event_row(KIND_LATE, tx, late, "after_complete") for late in uniq[i:])
                    uniq = uniq[:i]
                    break
                seen |= type_bit[e[4]]
            st["buf"] = uniq
        ready = 0
        while (ready < len(st["buf"]) and w_us is not None
               and st["buf"][ready][0] < w_us):
            ready += 1
        applied, st["buf"] = st["buf"][:ready], st["buf"][ready:]
        for e in applied:
            bit = type_bit[e[4]]
            if st["phase"] != OPEN:
                reason = "after_complete" if st["seen"] == full else "after_gap"
                out.append(event_row(KIND_LATE, tx, e, reason))
            elif st["n_events"] > 0 and e[0] - st["last_us"] > ttl_us:
                st["phase"] = EXPIRED_GAP
                st["closed_at_ms"] = wm_ms
                out.append(result_row(tx, st, "expired"))
                out.append(event_row(KIND_LATE, tx, e, "after_gap"))
            else:
                st["slots"][types.index(e[4])] = e[5]
                st["acc"] |= bit
                st["n_events"] += 1
                st["last_us"] = e[0]
                if st["first_us"] is None:
                    st["first_us"] = e[0]
                if st["acc"] == full:
                    st["phase"] = COMPLETE
                    st["closed_at_ms"] = wm_ms
                    out.append(result_row(tx, st, "complete"))
            st["seen"] |= bit
            st["p"] = e[:4]
        if (st["phase"] == OPEN and st["n_events"] > 0 and w_us is not None
                and (w_us - 1000) - st["last_us"] > ttl_us):
            st["phase"] = EXPIRED_TIMER
            st["closed_at_ms"] = wm_ms
            out.append(result_row(tx, st, "expired"))
        if st["phase"] != OPEN:
            st["slots"] = [None] * n_types
        timers = []
        if st["buf"]:
            timers.append(st["buf"][0][0] // 1000)
        if st["phase"] == OPEN and st["n_events"] > 0:
            timers.append((st["last_us"] + ttl_us + 1000) // 1000)
        if not timers and st["phase"] != OPEN and closed_retention_ms is not None:
            timers.append((st["closed_at_ms"] or wm_ms) + closed_retention_ms)
        save(state, st)
        if timers:
            state.setTimeoutTimestamp(max(min(timers), wm_ms, 1))

    return _keyed(step, types, slot_names, grouped, event_time=True)


def make_processing_time_processor(types: list[str], slot_names: list[str], ttl_ms: int,
                                   grouped: bool = False):
    """The function in processing time (wall-clock expiry):
    events are applied in arrival order and a transaction expires ``ttl_ms`` of processing time
    after its last event."""
    type_bit = {t: 1 << i for i, t in enumerate(types)}
    full = (1 << len(types)) - 1
    n_types = len(types)

    def step(tx: str, events: list[tuple], state, out: list) -> None:
        if state.exists:
            v = state.get
            st = {"phase": v[0], "acc": v[1], "n": v[2], "last_us": v[3],
                  "slots": list(v[4:4 + n_types])}
        else:
            st = {"phase": OPEN, "acc": 0, "n": 0, "last_us": None, "slots": [None] * n_types}
        if state.hasTimedOut:
            if st["phase"] == OPEN and st["n"] > 0:
                st["phase"] = EXPIRED_TIMER
                out.append([KIND_RESULT, tx, "expired"] + st["slots"]
                           + [st["n"], st["last_us"], None, None, None, None, None, None])
        else:
            for e in sorted(events, key=lambda e: e[:4]):
                if st["phase"] != OPEN:
                    out.append([KIND_LATE, tx, None] + [None] * n_types
                               + [None, None, e[1], e[2], e[3], e[4], e[0], "after_close"])
                    continue
                st["slots"][types.index(e[4])] = e[5]
                st["acc"] |= type_bit[e[4]]
                st["n"] += 1
                st["last_us"] = e[0]
                if st["acc"] == full:
                    st["phase"] = COMPLETE
                    out.append([KIND_RESULT, tx, "complete"] + st["slots"]
                               + [st["n"], st["last_us"], None, None, None, None, None, None])
            if st["phase"] == OPEN:
                state.setTimeoutDuration(ttl_ms)
        if st["phase"] != OPEN:
            st["slots"] = [None] * n_types
        state.update((st["phase"], st["acc"], st["n"], st["last_us"], *st["slots"]))

    return _keyed(step, types, slot_names, grouped, event_time=False)
