"""The scenario table: small transactions that each exercise one correlation rule.

Required types A..E, timeout 120 s, as_of 1000 s. ``B@5`` is an event of type B at second 5
whose log is ``B5``; ``!`` makes the log null. Made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = BASE + dt.timedelta(seconds=1000)

# transaction, events, status, slots A..E ('-' is null), n_events, last_seen (s), late count
SCENARIOS = [
    ("in_order", "A@0 B@5 C@10 D@15 E@20", "complete", "A0 B5 C10 D15 E20", 5, 20, 0),
    ("out_of_order", "D@0 A@4 E@9 C@11 B@20", "complete", "A4 B20 C11 D0 E9", 5, 20, 0),
    ("omitted", "A@0 B@5 D@10 E@15", "expired", "A0 B5 - D10 E15", 4, 15, 0),
    ("null_log", "A@0 B@1 C@2! D@3 E@4", "complete", "A0 B1 - D3 E4", 5, 4, 0),
    ("repeat", "A@0 A@3 B@5 C@6 D@7 E@8", "complete", "A3 B5 C6 D7 E8", 6, 8, 0),
    ("slow", "A@0 B@100 C@200 D@300 E@400", "complete", "A0 B100 C200 D300 E400", 5, 400, 0),
    ("repeat_keeps_alive", "A@0 A@100 B@200 C@201 D@202 E@203", "complete",
     "A100 B200 C201 D202 E203", 6, 203, 0),
    ("gap_equal", "A@0 B@120 C@121 D@122 E@123", "complete", "A0 B120 C121 D122 E123", 5, 123, 0),
    ("gap_over", "A@0 B@121 C@122 D@123 E@124", "expired", "A0 - - - -", 1, 0, 4),
    ("late_last_type", "A@0 B@1 C@2 D@3 E@200", "expired", "A0 B1 C2 D3 -", 4, 3, 1),
    ("second_full_set", "A@0 B@1 C@2 D@3 E@4 A@5 B@6 C@7 D@8 E@9", "complete",
     "A0 B1 C2 D3 E4", 5, 4, 5),
    ("tied_times", "A@0 B@0 C@0 D@0 E@0 E@0!", "complete", "A0 B0 C0 D0 E0", 5, 0, 1),
    ("unknown_type", "A@0 X@100 B@200", "expired", "A0 - - - -", 1, 0, 1),
    ("still_open", "A@950 B@1000", "pending", "A950 B1000 - - -", 2, 1000, 0),
    ("open_at_boundary", "A@880", "pending", "A880 - - - -", 1, 880, 0),
]


def scenario_messages():
    """Records (key, value, topic, partition, offset, timestamp, timestampType) for the table.

    ``seq`` follows the order written, so every event gets its own offset in one partition.
    """
    rows = []
    seq = 0
    for tx, evs, *_ in SCENARIOS:
        for tok in evs.split():
            t, at = tok.split("@")
            null = at.endswith("!")
            sec = int(at.rstrip("!"))
            log = None if null else f"{t}{sec}"
            value = json.dumps({"transaction": tx, "log": log}).encode()
            rows.append((json.dumps(tx).encode(), value, f"Events-Type{t}", 0, seq,
                         BASE + dt.timedelta(seconds=sec), 0))
            seq += 1
    return rows


def expected_results():
    out = {}
    for tx, _evs, status, slots, n, last, _late in SCENARIOS:
        vals = tuple(None if s == "-" else s for s in slots.split())
        out[tx] = (status, vals, n, BASE + dt.timedelta(seconds=last))
    return out


def expected_late_counts():
    return {tx: late for tx, *_rest, late in SCENARIOS}


MESSAGE_DDL = ("key binary, value binary, topic string, partition int, offset long, "
               "timestamp timestamp, timestampType int")
