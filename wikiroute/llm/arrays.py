"""Words of Arrow text columns as numpy arrays, and hashes over them.

A word is a longest run of bytes other than space and the ASCII controls
tab to carriage return.  Everything works on whole columns at once, so a
task spends its time in numpy loops rather than in Python ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# 0 for white space, 1 for all else: a word is a longest run of one class above 0.
SPACED = np.ones(256, dtype=np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xBF58476D1CE4E5B9)

SLICE_BYTES = 4 << 20

# What this worker keeps between tasks, by stage and key.
_kept: dict[tuple, object] = {}


def _forget_other_stages() -> int | None:
    context = TaskContext.get()
    stage = context.stageId() if context else None
    for key in [k for k in _kept if k[0] != stage]:
        del _kept[key]
    return stage


def kept_for_stage(key: Hashable, build: Callable[[], object]) -> object:
    """The result of ``build``, which this worker keeps for its later tasks of the same stage and then forgets."""
    key = (_forget_other_stages(), key)
    if key not in _kept:
        _kept[key] = build()
    return _kept[key]


def release_memory() -> None:
    """Return freed memory to the system, which Arrow and the C library otherwise keep while a worker waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(table: pa.RecordBatch | pa.Table, text: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple]:
    """Cut a batch into row ranges of about ``max_bytes`` of text, each with its text; a longer text gets its own."""
    if not len(text):
        return
    _forget_other_stages()
    size = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(text):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield table.slice(start, stop - start), text.slice(start, stop - start)
        start = stop
    release_memory()


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null counts as empty) and the offsets of its rows, from 0."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[text.offset: text.offset + len(text) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of a text column: word ``i`` is ``data[start[i]:stop[i]]``; row ``r`` has words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, text: pa.Array, classes: np.ndarray = SPACED) -> Words:
        """The words of a column; ``classes`` gives the class of each byte value."""
        data, rows = text_bytes(text)
        if not len(data):
            return cls(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64))
        kind = classes[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[rows] = edge[0] = edge[-1] = True
        edge[1:-1] |= kind[1:] != kind[:-1]
        start = np.flatnonzero((kind > 0) & edge[:-1])
        return cls(data, start, np.flatnonzero((kind > 0) & edge[1:]) + 1, np.searchsorted(start, rows))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        view = np.ndarray((len(self.data),), "<u8", np.concatenate([self.data, np.zeros(8, np.uint8)]).tobytes(), 0, (1,))
        at, left = self.start, self.stop - self.start
        out = left.astype(np.uint64) * _ODD_2
        out = mixed(out ^ (view[at] & _LOW_BYTES[np.minimum(left, 8)])) if len(at) else out
        live = np.flatnonzero(left > 8)
        at, left = at[live], left[live]
        while len(live):
            at, left = at + 8, left - 8
            out[live] = mixed(out[live] ^ (view[at] & _LOW_BYTES[np.minimum(left, 8)]))
            more = left > 8
            live, at, left = live[more], at[more], left[more]
        return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODD_2
    return values ^ (values >> np.uint64(32))


def rolling_hash(values: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive values, by doubling."""
    if len(values) < n:
        return np.zeros(0, dtype=np.uint64)
    power, block, size, total, covered = _ODD, values, 1, None, 0
    while True:
        if n & size:
            if total is None:
                total = block
            else:
                length = len(values) - covered - size + 1
                total = total[:length] * power + block[covered: covered + length]
            covered += size
        if covered == n:
            return mixed(total[: len(values) - n + 1])
        block = block[:-size] * power + block[size:]
        power, size = power * power, 2 * size


def rolling_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values, by doubling."""
    size = 1
    while 2 * size <= n:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = n - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated integer ranges ``starts[i] .. starts[i] + lengths[i] - 1``."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.arange(total) + np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
