"""Sort the suffixes of a text by induction, with the queues on disk.

A suffix that is larger than the one after it is induced in ascending order from
its successor, and any other in descending order.  Only the seeds, suffixes that are
smaller than both neighbours, are compared with each other.  Every suffix waits in
the queue of its first byte.  The queues share one scratch file, which belongs to the
task and is gone when it ends.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np


class Queues:
    """First-in first-out queues of positions, one for each byte value, in one unnamed file."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile(buffering=0)
        self.size, self.parts = 0, [[] for _ in range(256)]

    def put(self, positions: np.ndarray, values: np.ndarray) -> None:
        """Queue ``positions`` by their byte ``values``, keeping their order."""
        raw, at = memoryview(positions[np.argsort(values, kind="stable")].astype(np.uint32)).cast("B"), self.size
        counts = np.bincount(values, minlength=256)
        for value in np.flatnonzero(counts).tolist():
            self.parts[value].append((at, 4 * int(counts[value])))
            at += 4 * int(counts[value])
        while len(raw):
            done = os.pwrite(self.file.fileno(), raw, self.size)
            raw, self.size = raw[done:], self.size + done

    def take(self, value: int) -> np.ndarray:
        parts, self.parts[value] = self.parts[value], []
        return np.frombuffer(b"".join(os.pread(self.file.fileno(), size, at) for at, size in parts), np.uint32)


def words_of(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number, with zeros after the end."""
    words = np.append(text, np.zeros(7, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    return words


def sorted_by_begin(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` in the order of the ``depth`` bytes from there.

    Some bytes are compared at a time, and further ones only among positions that are equal so far.
    """
    words, at = words_of(np.append(text, np.zeros(depth, np.uint8))), at.copy()
    tied, group, done = np.arange(len(at)), np.zeros(len(at), np.uint64), 0
    while len(tied) and done < depth:
        size = min((64 - int(group[-1]).bit_length()) // 8, depth - done)
        key = words[at[tied] + done] >> np.uint64(64 - 8 * size)
        if done:
            key |= group << np.uint64(8 * size)
        order = np.argsort(key)
        at[tied], key = at[tied[order]], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        equal = ~(new[:-1] & new[1:])
        tied, group, done = tied[equal], np.cumsum(new[:-1][equal], dtype=np.uint64), done + size
    return at


def sorted_seeds(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes smaller than both neighbours, ordered by their first ``depth`` bytes."""
    step = np.diff(text.astype(np.int16))
    change = np.minimum.accumulate(np.where(step != 0, np.arange(len(step)), len(step))[::-1])[::-1]
    rises = np.append(np.append(step, -1)[change] > 0, False)  # the end is smaller than any suffix
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    return sorted_by_begin(text, seeds, depth)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes there, which are compared over at least ``depth`` bytes."""
    seeds = sorted_seeds(text, depth)
    cuts = np.searchsorted(text[seeds], np.arange(257))
    queues, larger = Queues(), []
    queues.put(np.array([len(text) - 1]), text[-1:])
    for value in range(256):
        ready = []
        while len(some := queues.take(value)):
            ready.append(some)
            before = some[some > 0] - 1
            before = before[text[before] >= value]
            queues.put(before, text[before])
        larger.append(np.concatenate(ready or [np.empty(0, np.uint32)]))
        before = seeds[cuts[value]:cuts[value + 1]] - 1
        queues.put(before, text[before])
    queues, order = Queues(), []
    for value in range(255, -1, -1):
        while len(some := queues.take(value)):
            order.append(some)
            before = some[some > 0] - 1
            before = before[text[before] <= value]
            queues.put(before, text[before])
        some = larger[value][::-1]
        order.append(some)
        before = some[some > 0] - 1
        before = before[text[before] < value]
        queues.put(before, text[before])
    return np.concatenate(order)[::-1]
