"""Word shingles of whole texts as sorted sets of 64-bit hashes, computed as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[start:end]``; equal strings have equal hashes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(_FACTOR, len(data)))])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """What ``slice_hashes`` gives for the ``width`` values from each position on, computed
    for all positions together."""
    values = data + np.uint64(1)
    last = max(len(data) - width + 1, 0)
    sums = np.zeros(last, np.uint64)
    for k in reversed(range(width)):
        sums *= np.uint64(_FACTOR)
        sums += values[k : k + last]
    return mix(sums)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is many times faster than the hash table that
    ``np.unique`` keeps, for short arrays and long ones."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    Words are separated by ASCII white space; A to Z count as lower case. A text with fewer
    words is one shingle as a whole; without words or text the set is empty.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    new_text = np.zeros(len(data) + 1, bool)
    new_text[np.concatenate([[0], ends])] = True
    before = np.concatenate([[True], space[:-1]])[: len(data)] | new_text[:-1]
    after = np.concatenate([space[1:], [True]])[: len(data)] | new_text[1:]
    starts, stops = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    words = slice_hashes(data, starts, stops)
    until = np.searchsorted(starts, ends)
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        runs[: len(words) - k] += words[k:] * np.uint64(2 * k + 3)
    runs, at, sets = mix(runs), 0, []
    for end in until.tolist():
        if 0 < end - at < width:
            factors = np.arange(3, 2 * (end - at) + 3, 2, dtype=np.uint64)
            sets.append(mix((words[at:end] * factors).sum(keepdims=True, dtype=np.uint64)))
        else:
            sets.append(distinct(runs[at : max(at, end - width + 1)]))
        at = end
    return sets
