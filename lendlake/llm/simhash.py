"""SimHash near-duplicates, found with tables of distances to reference fingerprints.

Equal fingerprints are one node.  Fingerprints within ``max_bits`` agree on at
least two of ``max_bits + 2`` bit ranges, so only those sharing two ranges are
compared.  There, every fingerprint has a row of Hamming distances to fixed
reference fingerprints.  Two fingerprints cannot be closer than the largest
difference between their rows, which discards nearly all pairs; the exact
distance decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.components import connected_components
from lendlake.functions.lineage import Workspace
from lendlake.llm.buckets import in_blocks, merge_labels, whole_groups
from lendlake.llm.word_ids import text_slices

SEED = 42
#: Reference fingerprints, spread at random over the 64-bit space.
REFERENCES = np.random.default_rng(SEED).integers(0, 1 << 64, 12, dtype=np.uint64)
BLOCK = 4096  # fingerprints of one key compared in one task at a time


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bits set in more than half of the text's shingle hashes; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    raw = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1 :].tolist(), strict=False)])
    count, ones = len(raw) // 8, np.zeros(64, np.int64)
    rows = np.frombuffer(raw, np.uint8).reshape(count, 8)
    for at in range(0, count, 1 << 16):
        ones += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fp long"
    )


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) with left[i] within ``max_bits`` of right[j], some rows of ``left`` at a time."""
    near, far = (np.bitwise_count(x[:, None] ^ REFERENCES).astype(np.int8) for x in (left, right))
    step = max(1, (1 << 21) // max(1, len(right)))
    for at in range(0, len(left), step):
        rows = near[at : at + step]
        i, j = np.nonzero((np.abs(rows[:, None, 0] - far[None, :, 0]) <= max_bits) & (np.abs(rows[:, None, 1] - far[None, :, 1]) <= max_bits))
        for r in range(2, len(REFERENCES)):
            keep = np.abs(rows[i, r] - far[j, r]) <= max_bits
            i, j = i[keep], j[keep]
        keep = np.bitwise_count(left[at + i] ^ right[j]) <= max_bits
        yield at + i[keep], j[keep]


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect all fingerprints (node, fp) within ``max_bits`` of each other."""
    ranges = max_bits + 2
    cuts = [64 * i // ranges for i in range(ranges + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    shared = np.array([a | b for a, b in combinations(masks, 2)], np.uint64).view(np.int64).tolist()
    keyed = distinct.withColumn("key", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ranges"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(shared)
    ]))).select("node", "fp", F.col("key.ranges").alias("ranges"), F.col("key.bits").alias("bits"))
    keyed = keyed.select("node", "fp", F.xxhash64("ranges", "bits").alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, ["key", "lo", "hi"]):
            node, own = np.asarray(table["node"]), np.asarray(table["own"])
            prints = np.asarray(table["fp"]).view(np.uint64)
            lo = np.asarray(table["lo"])
            label = np.arange(len(node))
            for first, end in groups:
                rows = np.arange(first, end)
                inner = own[rows] == lo[rows]
                left, right = rows[inner], rows if inner.all() else rows[~inner]
                for i, j in close_pairs(prints[left], prints[right], max_bits):
                    merge_labels(label, left[i], right[j])
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])

    return in_blocks(keyed, "key", "node", BLOCK).select("key", "lo", "hi", "own", "node", "fp").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest doc_id
    that links of at most ``max_bits`` differing bits reach.  Documents
    without words have fingerprint zero and link like any other; NULL ids
    keep their row and count for no component's id.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.save("fingerprints", fingerprints(docs, shingle_words))
    distinct = work.save("distinct", prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"))
    groups = connected_components(_links(distinct, max_bits), "a", "b")
    found = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
