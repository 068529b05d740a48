"""Removing text that repeats anywhere in the corpus, through suffix arrays.

Every string of ``length`` bytes has an anchor: the smallest hash of the
32-byte strings in it.  Equal strings have equal anchors, so neighbouring
strings with one anchor travel together, as one stretch, and anchors that
occur once need no further look.  The stretches of each shared anchor meet in
one shard, equal ones as a single text with a count.  A shard's suffix array
brings equal strings next to each other, and the common prefixes of
neighbours tell which are at least ``length`` bytes long.

An anchor inside a very common line has a stretch for every text around that
line, too many for one shard.  The strings of such crowded anchors are counted
by their hashes instead, which Spark combines before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace
from lendlake.llm.buckets import whole_groups
from lendlake.llm.suffixes import END, common_prefixes, suffix_array
from lendlake.llm.word_ids import ragged, text_slices

GRAM = 32  # bytes in the strings that anchors are hashes of
STRETCH = 1000  # strings in one stretch at most
WINDOW = 1 << 20  # strings whose anchors are computed at once
SHARD_BYTES = 2 << 20  # text in one suffix array, unless one anchor has more
CROWDED = 2000  # distinct stretches of one anchor that may meet in a shard
BREAK = 0xFF  # between the texts of a shard; no UTF-8 byte plus one


def _anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, place): the anchor of the string at each position, and where it first occurs in it."""
    hashed, span = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while span < GRAM:
        hashed = (hashed[:-span] * np.uint64(0xD6E8FEB86659FD93 + 2 * span)) ^ (hashed[span:] >> np.uint64(7)) ^ hashed[span:] << np.uint64(9)
        span *= 2
    hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    hashed ^= hashed >> np.uint64(29)
    # The low bits give way to the position, which finds the first of equal hashes.
    places = np.uint64((1 << (2 * WINDOW - 1).bit_length()) - 1)
    least, grams, span = hashed & ~places | np.arange(len(hashed), dtype=np.uint64), length - GRAM + 1, 1
    while 2 * span <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if grams > span:
        least = np.minimum(least[: span - grams], least[grams - span :])
    place = (least & places).astype(np.int64)
    return hashed[place], place


def stretches(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, count, anchor, again): runs of ``count`` strings of ``length`` bytes with one anchor.

    ``text`` holds texts of the given sizes one after the other; no string
    crosses from one to the next.  ``again`` tells that the anchor occurs more
    than once in the run, which may then repeat itself.
    """
    ends = np.cumsum(sizes)
    firsts = ends - sizes
    found = []
    for at in range(0, len(text) - length + 1, WINDOW):
        anchor, place = _anchors(text[at : at + WINDOW + length - 1], length)
        cut = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, firsts[(firsts > at) & (firsts < at + len(anchor))] - at])
        cut = np.unique(cut)
        stop = np.append(cut[1:], len(anchor))
        owner = np.searchsorted(ends, at + cut, side="right")
        count = np.minimum(stop, ends[owner] - length + 1 - at) - cut
        keep = count > 0
        cut, count = cut[keep], count[keep]
        parts = -(-count // STRETCH)
        nth = ragged(np.zeros(len(parts), np.int64), parts)
        cut, left = np.repeat(cut, parts) + nth * STRETCH, np.repeat(count, parts) - nth * STRETCH
        left = np.minimum(left, STRETCH)
        found.append((at + cut, left, anchor[cut], place[cut + left - 1] > place[cut]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """By text: where strings of ``length`` bytes start that occur again in these texts or their copies."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    joined = np.frombuffer(b"\xfe".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # breaks become 0xFF, the end 0
    assert joined[-1] == END
    before, shared = common_prefixes(joined, suffix_array(joined))
    ends = np.cumsum(sizes) - 1
    left = np.repeat(ends, sizes) - np.arange(len(joined))
    repeated = (shared >= length) & (left >= length) & (left[before] >= length)
    repeated[before[repeated]] = True
    repeated |= np.repeat(copies > 1, sizes) & (left >= length)
    starts = np.flatnonzero(repeated)
    return np.split(starts, np.searchsorted(starts, ends[:-1]))


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) of the bytes that strings starting at the sorted ``starts`` cover."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(starts[1:] > starts[:-1] + length) + 1
    return starts[np.concatenate([[0], gap])], starts[np.concatenate([gap - 1, [len(starts) - 1]])] + length


def repeated_spans(docs: DataFrame, work: Workspace, length: int, crowded: int = CROWDED) -> DataFrame:
    """(row, first, last): starts of repeated strings, as runs, by ``row`` of docs (row, text)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=WINDOW):
            raw = [(t or "").encode("utf-8", "replace") for t in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, raw), np.int64, len(raw))
            joined = b"".join(raw)
            start, count, anchor, again = stretches(np.frombuffer(joined, np.uint8), sizes, length)
            owner = np.searchsorted(np.cumsum(sizes), start, side="right")
            digest, view = xxhash.xxh3_64_intdigest, memoryview(joined)
            texts = np.fromiter((digest(view[a:b]) for a, b in zip(start.tolist(), (start + count + length - 1).tolist(), strict=True)), np.uint64, len(start))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(texts.view(np.int64)), batch["row"].take(pa.array(owner)),
                pa.array((start - (np.cumsum(sizes) - sizes)[owner]).astype(np.int64)), pa.array(count.astype(np.int32)), pa.array(again),
            ], ["anchor", "digest", "row", "start", "count", "again"])

    found = work.save("stretches", docs.mapInArrow(runs, "anchor long, digest long, row long, start long, count int, again boolean"))
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.bool_or("again").alias("again")).where("n > 1 or again").select("anchor")
    shared = work.save("shared", found.join(shared, "anchor", "left_semi"))
    work.drop("stretches")
    # One place to read each distinct stretch from.
    distinct = shared.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "count")).alias("at"))
    distinct = work.save("distinct", distinct)
    # Written first, so that its size is known and, if small, no stretch is shuffled to meet it.
    many = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("anchor", F.lit(True).alias("crowded"))
    many = work.save("crowded", many)
    wanted = distinct.join(many, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))).groupBy("at.row").agg(
        F.collect_list(F.struct("at.start", "at.count", "anchor", "digest", "copies", "crowded")).alias("parts")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for text, parts in zip(batch["text"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                raw = (text or "").encode("utf-8", "replace")
                yield pa.RecordBatch.from_pylist([
                    {k: p[k] for k in ("anchor", "digest", "copies", "crowded")} | {"part": raw[p["start"] : p["start"] + p["count"] + length - 1]}
                    for p in parts
                ])

    texts = docs.dropDuplicates(["row"]).join(wanted, "row").mapInArrow(read, "anchor long, digest long, copies long, crowded boolean, part binary")
    texts = work.save("texts", texts)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table, groups in whole_groups(batches, ["anchor"]):
            for first, end in groups:
                held.append(table.slice(first, end - first))
                size += held[-1].nbytes
                if size >= SHARD_BYTES:
                    yield from _repeated(pa.concat_tables(held), length)
                    held, size = [], 0
        if held:
            yield from _repeated(pa.concat_tables(held), length)

    few = texts.where("not crowded").drop("crowded")
    spans = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "anchor long, digest long, first int, last int")
    spans = work.save("spans", spans.unionByName(_counted(texts.where("crowded"), length)))
    return shared.join(spans, ["anchor", "digest"]).select(
        "row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
    )


def _counted(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, first, last): repeated starts in the texts of crowded anchors, by counting string hashes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for k, part in enumerate(batch["part"].to_pylist()):
                n, view = len(part) - length + 1, memoryview(part)
                strings = np.fromiter((digest(view[i : i + length]) for i in range(n)), np.uint64, n)
                same = batch.select(["anchor", "digest", "copies"]).take(pa.array(np.full(n, k)))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(np.arange(n, dtype=np.int32)), pa.array(strings.view(np.int64))], [*same.schema.names, "first", "string"])

    strings = texts.mapInArrow(hashes, "anchor long, digest long, copies long, first int, string long")
    again = strings.groupBy("anchor", "string").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "string")
    found = strings.join(again, ["anchor", "string"], "left_semi")
    run = F.col("first") - F.row_number().over(Window.partitionBy("anchor", "digest").orderBy("first"))
    return found.withColumn("run", run).groupBy("anchor", "digest", "run").agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("run")


def _repeated(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts in each text of a shard."""
    texts, copies = table["part"].to_pylist(), np.asarray(table["copies"])
    owner, first, last = [], [], []
    begin = 0
    for k, (starts, text) in enumerate(zip(repeated_starts(texts, copies, length), texts, strict=True)):
        a, b = _spans(starts - begin, 1)
        begin += len(text) + 1
        owner += [k] * len(a)
        first.append(a)
        last.append(b - 1)
    rows = pa.array(owner, pa.int64())
    yield pa.RecordBatch.from_arrays([
        table["anchor"].combine_chunks().take(rows), table["digest"].combine_chunks().take(rows),
        pa.array(np.concatenate(first), pa.int32()), pa.array(np.concatenate(last), pa.int32()),
    ], ["anchor", "digest", "first", "last"])


def remove_repeats(docs: DataFrame, length: int = 200, crowded: int = CROWDED) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Removes from the UTF-8 bytes of every ``text`` whatever is covered by a
    string of ``length`` bytes that also starts anywhere else, in the same
    text or another; all copies go.  Strings are judged on the input.
    ``kept`` has the remaining bytes, ``n_spans`` counts the removed runs.
    NULL texts are empty.  Anchors with more than ``crowded`` distinct
    stretches are counted instead of sorted, with the same result.  Columns of these names are replaced.
    """
    work = Workspace(docs.sparkSession, "repeats")
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    # A row's own key; equal rows share one and are removed alike.
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("row"), F.col("text").cast("string").alias("text"))
    runs = repeated_spans(texts, work, length, crowded).distinct().groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    joined = docs.withColumn("row", row).join(runs, "row", "left").drop("row")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.lit(b"").alias("kept")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["_runs"].to_pylist(), strict=True):
                raw = (text or "").encode("utf-8", "replace")
                spans: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"]) for r in found or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = last + length
                    else:
                        spans.append([first, last + length])
                edges = [0, *(e for s in spans for e in s), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(raw), len(raw) - len(kept), len(spans), kept))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            rest = batch.drop_columns(["_runs"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], [*rest.schema.names, "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return joined.select(*docs.columns, "_runs").mapInArrow(cut, schema)
