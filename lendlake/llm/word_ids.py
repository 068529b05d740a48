"""Token ids of repeated words, encoded once and gathered with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_TEXT_BYTES = 3 << 20  # text handled at once in a task; one longer document is handled alone


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... for every (start, length), one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if total + int(starts.max(initial=0)) < 1 << 31 else np.int64
    places = np.repeat((starts - (ends - lengths)).astype(kind), lengths)
    places += np.arange(total, dtype=kind)
    return places


class WordIds(dict):
    """Maps a word to its place in a flat pool of ids.

    Unknown words are collected while a text's words are looked up, then
    encoded together.  The memo starts afresh once it holds ``limit`` words,
    which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._new: list = []
        self._used = 0
        self._pool = np.zeros(1 << 16, np.int32)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)

    def __missing__(self, word) -> int:
        place = self[word] = len(self)
        self._new.append(word)
        return place

    def ids(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each word."""
        if len(self) > self._limit:
            self._reset()
        place = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self._new:
            ids, lengths = self._encode(self._new)
            self._new = []
            if self._used + len(ids) > len(self._pool):
                self._pool = np.concatenate([self._pool[: self._used], np.zeros(self._used + 2 * len(ids), np.int32)])
            self._pool[self._used : self._used + len(ids)] = ids
            self._start = np.concatenate([self._start, self._used + np.cumsum(lengths) - lengths])
            self._length = np.concatenate([self._length, lengths])
            self._used += len(ids)
        lengths = self._length[place]
        return self._pool[ragged(self._start[place], lengths)], lengths


def per_text(counts: np.ndarray, words_per_text: list[int]) -> np.ndarray:
    """Ids per text, from ids per word and words per text."""
    total = np.concatenate([[0], np.cumsum(counts)])
    ends = np.cumsum(words_per_text, dtype=np.int64)
    return total[ends] - total[ends - np.asarray(words_per_text, np.int64)]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = MAX_TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(lo, hi - lo)
