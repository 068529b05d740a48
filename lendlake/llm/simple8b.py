"""Simple-8b: unsigned integers packed into 64-bit words.

The top 4 bits of a word select how many values its other 60 bits hold.
Values are packed in blocks of 256 that start on a word of their own, so any
block can be decoded alone; ``offsets`` has each block's first word.
A value of more than 60 bits is written as an escape: a word with selector 0,
followed by the value as a whole word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values per word and bits per value, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


WIDTH16 = np.ceil(np.log2(np.arange(1, (1 << 16) + 1))).astype(np.uint8)  # bits of 0 to 65,535


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs, 16 bits at a time."""
    out = WIDTH16[values & np.uint64(0xFFFF)]
    for shift in (16, 32, 48) if values.max() >> np.uint64(16) else ():
        part = (values >> np.uint64(shift)) & np.uint64(0xFFFF)
        out = np.where(part > 0, WIDTH16[part] + np.uint8(shift), out)
    return out


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, offsets) of the values; all blocks are packed side by side, a word of each at a time."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    grid = np.zeros((blocks, BLOCK + 60), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:n] = values
    grid[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    width = _widths(grid)
    # The widest of the next 1, 2, 3, ... values gives the largest selector count that fits.
    choice = np.where(width[:, :BLOCK] > 60, 0, 14).astype(np.uint8)
    widest, reach = width, 1
    for selector in range(13, 0, -1):
        count, bits = int(COUNTS[selector]), int(BITS[selector])
        while reach < count:
            step = min(reach, count - reach)
            shifted = np.zeros_like(widest)
            shifted[:, :-step] = widest[:, step:]
            widest, reach = np.maximum(widest, shifted), reach + step
        choice[widest[:, :BLOCK] <= bits] = selector
    length = np.full(blocks, BLOCK)
    length[-1] = n - (blocks - 1) * BLOCK
    row, at, words, order = np.arange(blocks), np.zeros(blocks, np.int64), [], []
    filled = np.zeros(blocks, np.int64)
    while len(row):
        selector = choice[row, at]
        word = selector.astype(np.uint64) << np.uint64(60)
        for s in np.unique(selector):
            mine = np.flatnonzero(selector == s)
            if s:
                cells = grid[row[mine, None], at[mine, None] + np.arange(COUNTS[s])]
                shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
                word[mine] |= np.bitwise_or.reduce(cells << shifts, axis=1)
        words.append(word)
        order.append(row * 512 + filled[row])
        filled[row] += 1
        if (escaped := np.flatnonzero(selector == 0)).size:
            words.append(grid[row[escaped], at[escaped]])
            order.append(row[escaped] * 512 + filled[row[escaped]])
            filled[row[escaped]] += 1
        at = at + COUNTS[selector]
        going = at < length[row]
        row, at = row[going], at[going]
    packed = np.concatenate(words)[np.argsort(np.concatenate(order), kind="stable")]
    return packed, (np.cumsum(filled) - filled).astype(np.uint32)


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The n values, selector by selector over all words at once."""
    out = np.zeros(n, np.uint64)
    if not n:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)  # whole words that follow an escape
    for i in np.flatnonzero(selector == 0):
        if not raw[i]:
            raw[i + 1] = True
    held = np.where(raw, 0, COUNTS[np.where(raw, 0, selector)])
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    before = np.cumsum(held) - held
    start = block * BLOCK + before - before[offsets[block]]
    end = np.minimum((block + 1) * BLOCK, n)
    for s in np.unique(selector[~raw]):
        mine = np.flatnonzero((selector == s) & ~raw)
        if s == 0:
            out[start[mine]] = words[mine + 1]
            continue
        shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
        cells = (words[mine, None] >> shifts) & np.uint64((1 << int(BITS[s])) - 1)
        at = start[mine, None] + np.arange(COUNTS[s])
        keep = at < end[mine, None]
        out[at[keep]] = cells[keep]
    return out
