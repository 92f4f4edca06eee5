"""Whole texts of an Arrow column as byte arrays, cut into words and hashed in numpy.

Words are runs of bytes other than the six ASCII white-space characters.  Hashes are polynomials over random
64-bit values per byte, modulo 2**64, so a span's hash comes from two prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a column: their bytes, and where each row's bytes begin and end."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per row, how many of its bytes are flagged."""
        return span_sums(flags, self.offsets)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Consecutive rows of a string column, about ``max_bytes`` together; null counts as empty, no text is cut."""
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def span_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged bytes that do not cross rows: starts, ends, and for each row its first run (one more at the end)."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans(~IS_SPACE[block.data], block.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", _BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", _BASE_INVERSE, len(data) + 1)[starts])


def join_windows(left: np.ndarray, length: int, right: np.ndarray) -> np.ndarray:
    """Hashes of windows made of a ``left`` window of ``length`` units and the ``right`` window that follows it."""
    n = max(0, min(len(left), len(right) - length))
    return left[:n] + right[length : length + n] * np.uint64(pow(_STEP, length, 1 << 64))


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive units, built by doubling; compare only equal lengths."""
    done, at, power, size = None, 0, units, 1
    while True:
        if length & size:
            done, at = (power, size) if done is None else (join_windows(done, at, power), at + size)
        size *= 2
        if size > length:
            return done
        power = join_windows(power, size // 2, power)


def arrow_lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Lists of ``counts`` consecutive values each."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
