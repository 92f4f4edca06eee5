"""Suffix arrays and common prefixes of many short strings at once, in numpy."""

from __future__ import annotations

import numpy as np

#: Bits of a rank in a string set small enough to pack two ranks and a place into 64 bits.
PACKED = 21


def suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; a suffix ends with its string, and ends sort first, later strings' ends lowest.

    Larsson and Sadakane's refinement: suffixes are sorted by their first bytes, and within each group that is still
    tied by the rank of what follows, which doubles the compared length each time.  Settled suffixes are not touched.
    """
    n = len(data)
    piece = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end = offsets[1:][piece]
    place = np.arange(n)
    key, known = np.zeros(n, np.int64), 7
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(known, np.int64)])
    for k in range(known):
        key = key << 9 | np.where(place + k < end, padded[k : k + n], 0)
    order, rank = np.argsort(key), np.zeros(n, np.int64)
    key, moved = key[order], place
    while True:
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[moved]] = np.maximum.accumulate(np.where(fresh, moved, 0))
        tied = ~(fresh & np.concatenate([fresh[1:], [True]]))
        moved = moved[tied]
        if not len(moved):
            return order
        at = order[moved]
        after = at + known
        follows = np.where(after < end[at], rank[np.minimum(after, n - 1)] + len(offsets), len(offsets) - 1 - piece[at])
        if n + len(offsets) < 1 << PACKED:  # ranks and places fit one number, and sorting numbers is quicker than ordering them
            key = rank[at] << 2 * PACKED | follows << PACKED | place[: len(at)]
            key.sort()
            sort, key = key & (1 << PACKED) - 1, key >> PACKED
        else:
            key = rank[at] << 32 | follows
            sort = np.argsort(key)
            key = key[sort]
        order[moved] = at[sort]
        known *= 2


def common_prefixes(data: np.ndarray, offsets: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order`` (Kasai et al., 2001).

    Where the bytes before both suffixes agree too, the value is one less than at the position before, so only the
    other positions are compared byte by byte, eight at a time.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    place = np.arange(n)
    carried = (place > 0) & (before > 0) & ~begins[:-1] & ~begins[before]
    carried &= data[place - 1] == data[before - 1]
    words = np.ndarray(n, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    end = np.repeat(offsets[1:], np.diff(offsets))
    out = np.zeros(n, np.int64)
    a = np.flatnonzero(~carried & (before >= 0))
    b, most = before[a], np.minimum(end[a] - a, end[before[a]] - before[a])
    done = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        differ = words[a[open_] + done[open_]] ^ words[b[open_] + done[open_]]
        done[open_] += np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3)
        open_ = open_[(differ == 0) & (done[open_] < most[open_])]
    out[a] = np.minimum(done, most)
    last = np.maximum.accumulate(np.where(carried, 0, place))
    return np.where(carried, out[last] - (place - last), out)
