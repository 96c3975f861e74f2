"""A row-at-a-time model of the correlation rules, used to check the distributed plans.

Events are tuples (transaction, event_type, log, ts_us, topic, partition, offset).
"""

from __future__ import annotations

from collections import defaultdict

TYPES = ("TypeA", "TypeB", "TypeC", "TypeD", "TypeE")


def correlate_model(events, ttl_us: int, as_of_us: int | None = None, types=TYPES):
    evs = [e for e in set(events) if e[1] in types]
    if as_of_us is not None:
        evs = [e for e in evs if e[3] <= as_of_us]
    if as_of_us is None:
        as_of_us = max(e[3] for e in evs)
    by_tx = defaultdict(list)
    for e in evs:
        by_tx[e[0]].append(e)
    results, late = {}, {}
    for tx, es in by_tx.items():
        es.sort(key=lambda e: (e[3], e[4], e[5], e[6]))
        seen, slots, n, last, broken, first = set(), {}, 0, None, False, None
        for i, e in enumerate(es):
            covered_before = seen >= set(types)
            gap = i > 0 and e[3] - es[i - 1][3] > ttl_us
            broken = broken or gap
            if broken or covered_before:
                late[(e[4], e[5], e[6])] = "after_complete" if covered_before else "after_gap"
            else:
                slots[e[1]] = e[2]
                n += 1
                last = e[3]
                first = e[3] if first is None else first
            seen.add(e[1])
        acc_types = set(slots)
        if acc_types >= set(types):
            status = "complete"
        elif as_of_us - last > ttl_us:
            status = "expired"
        else:
            status = "pending"
        results[tx] = (status, tuple(slots.get(t) for t in types), n, last)
    return results, late
