"""Counts of words, distinct words, capitals, code points and symbols in one pass over a text's bytes.

A text is read as UTF-8 by a transducer with two states, inside and between
words.  ``CLASSES`` gives each byte its class; the class alone decides the
next state, so all bytes of a batch step at once.  Entering and leaving a
word marks its span, and the spans go into an open-addressed hash table that
compares the bytes of every word with the word it meets, so equal hashes
never count as equal words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.word_ids import text_slices

SYMBOLS = b"#$%&*|"
WORD, POINT, CAPITAL, SYMBOL = 1, 2, 4, 8  # what a byte is part of, starts or is
#: Class of every byte. Bytes 0x80 to 0xBF go on with a code point that an earlier byte starts.
CLASSES = np.array(
    [
        (WORD if b != 0x20 and not 0x09 <= b <= 0x0D else 0)
        | (POINT if not 0x80 <= b <= 0xBF else 0)
        | (CAPITAL if 0x41 <= b <= 0x5A else 0)
        | (SYMBOL if b in SYMBOLS else 0)
        for b in range(256)
    ],
    np.uint8,
)
LONG_WORD = 64  # longer words are compared as Python bytes
COUNTS = ["n_words", "n_distinct", "n_capitals", "n_points", "n_symbols"]
MIX = np.uint64(0x9E3779B97F4A7C15)


def _chunk(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at: int) -> np.ndarray:
    """Bytes at to at+8 of every word as one number, with zeros past the word's end."""
    views = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    spare = np.clip(8 - (lengths - at), 0, 8).astype(np.uint64) * np.uint64(8)
    found = views[starts + at]
    return np.where(spare == 64, np.uint64(0), found << (spare & np.uint64(63)))


def distinct_words(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the words that are the first of their kind to enter the table for their text.

    ``padded`` holds the bytes and eight more; ``text`` is each word's text.
    """
    order = np.argsort(-lengths, kind="stable") if len(lengths) and lengths.max() > 8 else np.arange(len(lengths))
    starts, lengths, text = starts[order], lengths[order], text[order]
    chunks = []
    key = (text.astype(np.uint64) << np.uint64(8)) + np.minimum(lengths, 255).astype(np.uint64)
    for at in range(0, min(int(lengths.max(initial=0)), LONG_WORD), 8):
        n = np.searchsorted(-lengths, -at, side="left")  # words with bytes from here on come first
        chunks.append(_chunk(padded, starts[:n], lengths[:n], at))
        key[:n] = (key[:n] ^ chunks[-1]) * MIX
        key[:n] ^= key[:n] >> np.uint64(29)
    first = _long_words(padded, starts, lengths, text)
    todo = np.arange(np.searchsorted(-lengths, -LONG_WORD, side="left"), len(lengths))
    size = 1 << max(4, int(2 * len(todo)).bit_length())
    table = np.full(size, -1, np.int64)
    slot = ((key * MIX) >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)
    found = [first]
    while len(todo):
        # Words meet the holder of their slot; free slots go to one of those that ask for it.
        at = slot[todo]
        free = table[at] < 0
        table[at[free]] = todo[free]
        holder = table[at]
        found.append(todo[free & (holder == todo)])
        same = (text[holder] == text[todo]) & (lengths[holder] == lengths[todo])
        for i, chunk in enumerate(chunks):
            n = np.searchsorted(-lengths, -8 * i, side="left")
            both = np.flatnonzero(same & (todo < n) & (holder < n))
            if not len(both):
                break
            same[both] = chunk[todo[both]] == chunk[holder[both]]
        todo = todo[~same]
        slot[todo] = (slot[todo] + 1) & (size - 1)
    return order[np.concatenate(found)]


def _long_words(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> np.ndarray:
    seen, first = set(), []
    for i in range(int(np.searchsorted(-lengths, -LONG_WORD, side="left"))):
        word = (int(text[i]), padded[starts[i] : starts[i] + lengths[i]].tobytes())
        if word not in seen:
            seen.add(word)
            first.append(i)
    return np.array(first, np.int64)


def count_texts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """The five counts of every text; NULL counts as empty."""
    texts = texts.fill_null("")
    cuts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(cuts[-1] - cuts[0] + 8, np.uint8)
    if len(data) > 8:
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[cuts[0] : cuts[-1]]
    cuts -= cuts[0]
    kinds = CLASSES[data[:-8]]
    word = np.concatenate([[False], (kinds & WORD).astype(bool), [False]])
    enters = word[1:] & ~word[:-1]
    inner = cuts[(cuts > 0) & (cuts < len(kinds))]  # a word ends where its text ends
    enters[inner] = word[inner + 1]
    leaves = word[:-1] & ~word[1:]
    leaves[inner] = word[inner]
    starts, ends = np.flatnonzero(enters), np.flatnonzero(leaves)
    text = np.searchsorted(cuts, starts, side="right") - 1
    first = distinct_words(data, starts, ends - starts, text)

    def per_text(kind: int) -> np.ndarray:
        places = np.flatnonzero(kinds & kind)
        return np.diff(np.searchsorted(places, cuts))

    count = lambda owners: np.bincount(owners, minlength=len(texts))
    return {
        "n_words": count(text),
        "n_distinct": count(text[first]),
        "n_capitals": per_text(CAPITAL),
        "n_points": per_text(POINT),
        "n_symbols": per_text(SYMBOL),
    }


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the five counts in place of the text.

    Words are runs of characters other than blank, tab and line breaks, and
    case counts.  A NULL text counts as empty.
    """
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = count_texts(batch["text"])
            columns = [batch[c] for c in kept] + [pa.array(counts[c].astype(np.int64)) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *COUNTS])

    schema = docs.select(*kept).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)
