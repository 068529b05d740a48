"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Suffixes are smaller (S) or larger (L) than the one after them.  The leftmost
of each run of S suffixes are sorted first: by the text up to the next one,
then by repeatedly naming pairs of names.  Two linear passes over the buckets
of first characters put all L and then all S suffixes in place, a whole
bucket at a time.
"""

from __future__ import annotations

import numpy as np

END = 0  # closes a text; smaller than all else and used once


def _words_at(text: np.ndarray, size: int) -> np.ndarray:
    """The 8 bytes from each of the first ``size`` positions, as unaligned little-endian numbers."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((size,), "<u8", buffer=padded.data, strides=(1,))


def _dense(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new) - 1
    return rank


def _sorted_leftmost(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The leftmost-smaller positions ``at`` in the order of their suffixes."""
    length = np.diff(at, append=len(text) - 1) + 1
    words, name, done = _words_at(text, len(text)), np.zeros(len(at), np.int64), 0
    part = np.arange(len(at))
    while len(part):  # eight characters at a time; where one substring ends, the longer one is smaller
        left = np.clip(length[part] - done, 0, 8)
        here = np.where(left > 0, words[np.minimum(at[part] + done, len(text) - 1)], 0).byteswap()
        blank = (8 * (8 - left)).astype(np.uint64)
        key = np.where(left > 0, here | ((np.uint64(1) << (blank & np.uint64(63))) - np.uint64(1)), ~np.uint64(0))
        order = np.lexsort((key, name[part]))
        first, second = name[part][order], key[order]
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        base = np.concatenate([[True], first[1:] != first[:-1]])
        group = np.arange(len(part))
        start = np.maximum.accumulate(np.where(base, group, 0))
        inner = np.maximum.accumulate(np.where(new, group, 0)) - start
        name[part[order]] = first + inner  # names leave room for as many as share them
        done += 8
        alive = np.zeros(len(part), bool)
        size = np.diff(np.append(np.flatnonzero(new), len(part)))
        alive[order] = np.repeat(size > 1, size)
        more = np.zeros(len(part), bool)
        more[order] = np.repeat(np.maximum.reduceat(length[part][order] > done, np.flatnonzero(new)), size)
        part = part[alive & more]
    order = np.argsort(name, kind="stable")
    rank, step = _dense(order, np.concatenate([[True], np.diff(name[order]) != 0])), 1
    while rank.max() + 1 < len(at):
        after = np.zeros(len(at), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (len(at) + 1) + after
        order = np.argsort(key)
        rank, step = _dense(order, np.concatenate([[True], np.diff(key[order]) != 0])), 2 * step
    out = np.empty(len(at), np.int64)
    out[rank] = at
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; ``text`` is uint8 and ends with its only END."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    step = np.append(np.sign(text[1:].astype(np.int16) - text[:-1]), 1)  # the end counts as smaller-type
    until = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    small = step[until] > 0
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds = _sorted_leftmost(text, leftmost)
    seed_cut = np.searchsorted(text[seeds], np.arange(257))
    count = np.bincount(text, minlength=256)
    end = np.cumsum(count)
    begin = end - count
    out = np.empty(n, np.int64)
    head, tail = begin.copy(), end.copy()

    def before(found: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predecessors of one kind, grouped by first character in the order found."""
        prior = found[found > 0] - 1
        prior = prior[small[prior] == kind]
        char = text[prior]
        prior = prior[np.argsort(char, kind="stable")]
        sizes = np.bincount(char, minlength=256)
        return prior, sizes, np.arange(len(prior)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def put_larger(found: np.ndarray) -> None:
        prior, sizes, nth = before(found, False)
        out[np.repeat(head, sizes) + nth] = prior
        head[:] += sizes

    def put_smaller(found: np.ndarray) -> None:
        prior, sizes, nth = before(found, True)
        out[np.repeat(tail, sizes) - 1 - nth] = prior
        tail[:] -= sizes

    chars = np.flatnonzero(count)
    for c in chars:
        done = begin[c]
        while done < head[c]:
            done, last = head[c], done
            put_larger(out[last:done])
        put_larger(seeds[seed_cut[c] : seed_cut[c + 1]])
    out[0] = n - 1
    for c in chars[::-1]:
        done = end[c]
        while tail[c] < done:
            done, last = tail[c], done
            put_smaller(out[done:last][::-1])
        put_smaller(out[begin[c] : head[c]][::-1])
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(before, length) by text position: the suffix sorted just before, and how many characters both share.

    Only where the preceding characters differ are texts compared; any other
    position shares one character less than the position before it.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    place = np.arange(n)
    fresh = (place == 0) | (before <= 0)
    fresh |= text[place - 1] != text[np.maximum(before, 1) - 1]
    start = np.flatnonzero(fresh)
    length = np.zeros(n, np.int64)
    words = _words_at(text, n)
    at = start[before[start] >= 0]
    while len(at):
        one, two = at + length[at], before[at] + length[at]
        inside = np.maximum(one, two) < n
        at, one, two = at[inside], one[inside], two[inside]
        differ = words[one] ^ words[two]
        same = differ == 0
        low = differ & (~differ + np.uint64(1))
        length[at] += np.where(same, 8, (np.bitwise_count(low - np.uint64(1)) // 8).astype(np.int64))
        at = at[same]
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return before, np.maximum(length[last] - (place - last), 0)
