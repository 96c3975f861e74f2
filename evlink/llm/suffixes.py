"""Sorted suffixes with their common prefixes, by induced sorting in external memory.

Suffixes fall into two kinds: greater (L) or smaller (S) than the one after them. Once the leftmost
S suffixes of each run are sorted, one pass in ascending order induces all L suffixes, and one in
descending order all S suffixes: a suffix taken from the queue puts the one before it, led by its
own letter, into the queue. Common prefixes travel along: two suffixes induced from two others
share one letter more than those. The leftmost S suffixes are themselves sorted by naming the
stretches between them, which induction sorts too, and sorting the shorter text of names, by the
same means while it exceeds the memory allowed and directly below.

Suffixes leave the queue in order and enter each letter's part of it in order, so a queue is one
run per letter. Runs beyond the memory allowed are kept in a temporary file of the task.
"""

from __future__ import annotations

import heapq
import tempfile
from collections.abc import Iterator

import numpy as np

from evlink.llm import arrays

_BATCH = 1 << 16


class LetterQueue:
    """A priority queue of (position, common prefix) pairs by letter, in order of arrival within a
    letter. Pairs beyond ``memory`` go to a temporary file."""

    def __init__(self, memory: int, descending: bool = False):
        self.memory, self.held, self.file = memory, 0, None
        self.direction = -1 if descending else 1
        self.runs: dict[int, list] = {}
        self.heap: list[int] = []

    def push(self, letter: int, at: np.ndarray, common: np.ndarray) -> None:
        if letter not in self.runs:
            heapq.heappush(self.heap, self.direction * letter)
        run = self.runs.setdefault(letter, [])
        if self.held + len(at) > self.memory:
            self.file = self.file or tempfile.TemporaryFile()
            run.append((self.file.seek(0, 2), len(at)))
            self.file.write(at.tobytes() + common.tobytes())
        else:
            self.held += len(at)
            run.append((at, common))

    def letters(self) -> Iterator[int]:
        """The letters in order, those that arrive meanwhile included."""
        while self.heap:
            yield self.direction * heapq.heappop(self.heap)

    def pop(self, letter: int, newest: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The letter's pairs in batches, those that arrive meanwhile included; ``newest`` first,
        if wanted, with each batch in its old order."""
        run = self.runs.get(letter, [])
        while run:
            parts, size = [], 0
            while run and size < _BATCH:
                at, common = run.pop() if newest else run.pop(0)
                if isinstance(common, int):
                    self.file.seek(at)
                    size += common
                    raw = self.file.read(9 * common)
                    at, common = np.frombuffer(raw, np.int64, common), np.frombuffer(raw, np.uint8, common, 8 * common)
                else:
                    self.held -= len(at)
                    size += len(at)
                parts.append((at, common))
            yield tuple(np.concatenate(x) for x in zip(*(parts[::-1] if newest else parts)))
        self.runs.pop(letter, None)


class _Induction:
    """Hands processed suffixes on: each puts the one before it into the queue, if that is of the
    wanted kind, with the common prefix it has there with the entry before it."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, queue: LetterQueue, depth: int):
        self.text, self.wanted, self.queue, self.depth = text, wanted, queue, depth
        self.since = np.zeros(int(text.max()) + 1 if depth else 0, np.uint8)

    def feed(self, at: np.ndarray, common: np.ndarray) -> None:
        for k in range(0, len(at), _BATCH):
            self._feed(at[k:k + _BATCH], common[k:k + _BATCH])

    def _feed(self, at: np.ndarray, common: np.ndarray) -> None:
        source = np.flatnonzero(self.wanted[at - 1] & (at > 0))
        letters = self.text[at[source] - 1]
        order = np.argsort(letters, kind="stable")
        source, letters = source[order], letters[order]
        first = np.flatnonzero(np.r_[True, letters[1:] != letters[:-1]][:len(letters)])
        bounds, shared = np.append(first, len(letters)).tolist(), np.zeros(len(source), np.uint8)
        if self.depth:
            # Least common prefix from just after the letter's last entry up to this one.
            table = [common]
            while len(table[-1]) > 1 << (len(table) - 1):
                half = 1 << (len(table) - 1)
                table.append(np.minimum(table[-1][:-half], table[-1][half:]))
            before = np.r_[-1, source[:-1]][:len(source)]
            before[first] = -1
            level = np.frexp((source - before).astype(float))[1] - 1
            for k in np.unique(level):
                of = np.flatnonzero(level == k)
                shared[of] = np.minimum(table[k][before[of] + 1], table[k][source[of] + 1 - (1 << int(k))])
            shared[first] = np.minimum(shared[first], self.since[letters[first]])
            shared = np.minimum(shared, self.depth - 1) + np.uint8(1)
            self.since = np.minimum(self.since, common.min())
            tail = np.append(np.minimum.accumulate(common[::-1])[::-1], self.depth)
            if len(source):
                self.since[letters[first]] = tail[source[np.array(bounds[1:]) - 1] + 1]
        for a, b in zip(bounds[:-1], bounds[1:]):
            self.queue.push(int(letters[a]), at[source[a:b]] - 1, shared[a:b])


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, common: np.ndarray, depth: int,
            memory: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes in descending order, each with the prefix it shares with the one before it in
    that order, from the sorted leftmost S suffixes ``seeds``."""
    none = np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def seam(i: int | None, j: int) -> int:
        return int(common_prefixes(text, np.array([i]), np.array([j]), depth)[0]) if depth and i is not None else 0

    waiting, large = LetterQueue(memory), LetterQueue(memory, descending=True)
    induction = _Induction(text, ~small, waiting, depth)
    starts = np.flatnonzero(np.r_[True, text[seeds[1:]] != text[seeds[:-1]]])
    groups = dict(zip(text[seeds[starts]].tolist(), zip(starts.tolist(), np.append(starts[1:], len(seeds)).tolist())))
    for letter in groups:
        waiting.push(letter, *none)
    for letter in waiting.letters():
        last = None
        for at, shared in waiting.pop(letter):
            if len(at):
                shared[0] = shared[0] if last is not None else 0
                last = int(at[-1])
                large.push(letter, at, shared)
                induction.feed(at, shared)
        if letter in groups:
            a, b = groups[letter]
            shared = common[a:b].copy()
            shared[0] = seam(last, int(seeds[a]))
            induction.feed(seeds[a:b], shared)

    waiting = LetterQueue(memory, descending=True)
    induction = _Induction(text, small, waiting, depth)
    for letter in large.heap:
        waiting.push(-letter, *none)
    waiting.push(int(text[-1]), np.array([len(text) - 1]), np.zeros(1, np.uint8))
    for letter in waiting.letters():
        last = None
        for at, shared in waiting.pop(letter):
            if len(at):
                shared[0] = shared[0] if last is not None else 0
                last = int(at[-1])
                yield at, shared
                induction.feed(at, shared)
        after = None
        for at, shared in large.pop(letter, newest=True):
            at, ahead = at[::-1], shared[::-1]
            shared = np.r_[seam(last, int(at[0])) if after is None else after, ahead[:-1]].astype(np.uint8)
            after = ahead[-1]
            yield at, shared
            induction.feed(at, shared)


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Letters that the suffixes at a[k] and b[k] share, counted up to ``depth``."""
    shared, open_, step, last = np.full(len(a), depth, np.uint8), np.arange(len(a)), np.arange(8), len(text) - 1
    for done in range(0, depth, 8):
        i, j = a[open_, None] + done + step, b[open_, None] + done + step
        equal = (text[np.minimum(i, last)] == text[np.minimum(j, last)]) & (np.maximum(i, j) <= last)
        ended = ~equal.all(axis=1)
        shared[open_[ended]] = np.minimum(done + equal[ended].argmin(axis=1), depth)
        open_ = open_[~ended]
        if not len(open_):
            break
    return shared


def _ranked(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a text in memory, sorted by their first ``depth`` letters by doubling."""
    rank, reach = names.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-reach] = rank[reach:] + 1
        key = rank * (rank.max() + 2) + ahead
        order = np.argsort(key)
        reach *= 2
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.r_[False, np.diff(key[order]) > 0])
        if reach >= min(depth, len(key)) or rank[order[-1]] == len(key) - 1:
            return order


def sorted_suffixes(text: np.ndarray, depth: int, memory: int = 1 << 24,
                    prefixes: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The suffixes of ``text`` in descending order of their first ``depth`` letters (at most 255),
    in batches of positions and of the prefix each shares with the one before it.

    The letters are not negative, and the last one occurs nowhere else and is the smallest.
    ``memory`` is how many entries a queue holds outside its file, and how long a text of names may
    be to be sorted directly.
    """
    n = len(text)
    if n == 1:
        yield np.zeros(1, np.int64), np.zeros(1, np.uint8)
        return
    turn = np.where(text[1:] != text[:-1], np.arange(n - 1), n - 2)
    turn = np.minimum.accumulate(turn[::-1])[::-1]  # where each run of equal letters ends
    small = np.append(text[turn + 1] > text[turn], True)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1

    # Name the stretches from each leftmost S letter to the next by their order.
    seeds = left[np.argsort(text[left], kind="stable")]
    is_left = np.zeros(n, bool)
    is_left[left] = True
    order = np.concatenate([at[is_left[at]] for at, _ in _induce(text, small, seeds, np.zeros(len(seeds), np.uint8), 0, memory)])[::-1]
    place = np.searchsorted(left, order)
    ends = np.append(left[1:], n - 1)[place] + 1
    stretch = arrays.run_hashes(text, order, ends) ^ arrays.mix((ends - order).astype(np.uint64))
    names = np.empty(len(left), np.int64)
    names[place] = np.cumsum(np.r_[False, stretch[1:] != stretch[:-1]])
    if len(left) <= memory:
        ranked = _ranked(names, depth)
    else:
        ranked = np.concatenate([at for at, _ in sorted_suffixes(names, depth, memory, False)])[::-1]
    seeds = left[ranked]
    common = np.zeros(len(seeds), np.uint8)
    if prefixes:
        for k in range(1, len(seeds), _BATCH):
            common[k:k + _BATCH] = common_prefixes(text, seeds[k - 1:k - 1 + _BATCH][:len(seeds) - k], seeds[k:k + _BATCH], depth)
    yield from _induce(text, small, seeds, common, depth if prefixes else 0, memory)
