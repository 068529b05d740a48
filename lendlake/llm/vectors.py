"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points in order of
cosine.  The index lists, for each pair of reference points, the vectors
that have both among their nearest; vectors that share a list share at least
two reference points and are compared exactly.  Equal vectors are one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.components import connected_components
from lendlake.functions.lineage import Workspace
from lendlake.llm.buckets import in_blocks, merge_labels, whole_groups

BLOCK = 2048  # vectors of one list compared in one task at a time


def _unit(rows: pa.Array, size: int) -> np.ndarray:
    flat = np.asarray(rows.flatten(), np.float64).reshape(-1, size)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _described(distinct: DataFrame, references: dict[int, np.ndarray], nearest: int) -> DataFrame:
    """Adds ``keys``: a number for each pair among the vector's nearest reference points, ascending."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch["vector"]))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                points = references[size]
                order = np.argsort(-(_unit(part["vector"], size) @ points.T), axis=1, kind="stable")[:, :nearest]
                order = np.sort(order, axis=1)
                if order.shape[1] > 1:
                    keys = np.stack([order[:, a] * len(points) + order[:, b] for a, b in combinations(range(order.shape[1]), 2)], axis=1)
                else:
                    keys = order
                keys = np.sort(keys, axis=1) + (size << 32)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], part["copies"], part["vector"], pa.array(keys.tolist(), pa.list_(pa.int64()))],
                    ["node", "copies", "vector", "keys"],
                )

    return distinct.mapInArrow(run, "node long, copies long, vector array<double>, keys array<long>")


def _first_shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest key that both rows of each pair hold."""
    out = np.full(len(one), np.iinfo(np.int64).max)
    for k in range(one.shape[1] - 1, -1, -1):
        out = np.where((two == one[:, k : k + 1]).any(axis=1), one[:, k], out)
    return out


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.9, references: int = 512, nearest: int = 6, seed: int = 1
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Two vectors link at a cosine of ``min_cosine`` or more, in double
    precision.  Vectors that are NULL, zero, or hold NULL or non-finite
    components, and vectors of different lengths, do not link.  The index
    covers all vectors; only its reference points are a sample, of at most
    ``references`` vectors of each length.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = work.save(
        "distinct", rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .where("node is not null"),
    )
    points: dict[int, list] = {}
    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    for size in sizes:
        sample = distinct.where(F.size("vector") == size).orderBy(F.xxhash64(F.lit(seed), "node")).limit(references)
        found = np.array([r.vector for r in sample.select("vector").collect()])
        found = found / np.abs(found).max(axis=1, keepdims=True)
        points[size] = found / np.linalg.norm(found, axis=1, keepdims=True)
    index = work.save("index", _described(distinct, points, nearest))
    listed = index.withColumn("key", F.explode("keys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, ["key", "lo", "hi"]):
            node, own, lo, key, copies = (np.asarray(table[c]) for c in ("node", "own", "lo", "key", "copies"))
            links, label = np.zeros(len(node), np.int64), np.arange(len(node))
            for first, end in groups:
                part = table.slice(first, end - first)
                vector = _unit(part["vector"].combine_chunks(), len(part["vector"][0]))
                keys = np.asarray(part["keys"].combine_chunks().flatten()).reshape(len(part), -1)
                inner = own[first:end] == lo[first:end]
                whole = bool(inner.all())
                left, right = np.flatnonzero(inner), np.arange(len(part)) if whole else np.flatnonzero(~inner)
                for at in range(0, len(left), 256):
                    i, j = np.nonzero(vector[left[at : at + 256]] @ vector[right].T >= min_cosine)
                    i, j = left[at + i], right[j]
                    if whole:
                        i, j = i[i < j], j[i < j]
                    once = _first_shared(keys[i], keys[j]) == key[first]  # a pair may share several lists
                    i, j = first + i[once], first + j[once]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    merge_labels(label, i, j)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[found]), pa.array(links[found]), pa.array(node[label[found]])], ["node", "links", "root"]
            )

    linked = work.save("links", in_blocks(listed, "key", "node", BLOCK).mapInArrow(run, "node long, links long, root long"))
    groups = connected_components(linked, "node", "root")
    counted = linked.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(counted, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
