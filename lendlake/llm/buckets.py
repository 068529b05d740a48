"""Comparing rows that share a key, in blocks of bounded size.

Similarity searches here give each row a few keys and compare only rows that
share one.  A key held by many rows is cut into blocks of at most about
``block`` rows, and every pair of blocks is a group of its own, so no task
holds an unbounded group and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(keyed: DataFrame, key: str, row_id: str, block: int) -> DataFrame:
    """Rows whose key is shared, dealt out and sorted by (key, lo, hi).

    A row's own block is ``own``; it meets block t in the group of
    (min(own, t), max(own, t)).
    """
    shared = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block).cast("int")
    return (
        keyed.join(shared, key)
        .withColumn("own", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
        .withColumn("_t", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("lo", F.least("own", "_t"))
        .withColumn("hi", F.greatest("own", "_t"))
        .drop("_n", "_t")
        .repartition(key, "lo", "hi")
        .sortWithinPartitions(key, "lo", "hi")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables that hold only whole groups of sorted rows, with each group's first and last+1 row."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch[k]) for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        head = tuple(c[0] for c in columns)
        if last is not None and head != last:
            yield _grouped(pa.Table.from_batches(held), keys)
            held = []
        last = tuple(c[-1] for c in columns)
        if len(new):
            yield _grouped(pa.Table.from_batches([*held, batch.slice(0, new[-1])]), keys)
            held = [batch.slice(new[-1])]
        else:
            held.append(batch)
    if held:
        yield _grouped(pa.Table.from_batches(held), keys)


def _grouped(table: pa.Table, keys: list[str]) -> tuple[pa.Table, list[tuple[int, int]]]:
    table = table.combine_chunks()
    columns = [np.asarray(table[k]) for k in keys]
    cuts = [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist(), table.num_rows]
    return table, list(zip(cuts, cuts[1:], strict=False))


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; label holds each row's group, its smallest row."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label[label] != label).any():
            label[:] = label[label]
