"""Exact search for the largest inner products, longest vectors first.

Candidates are sorted by length, dealt into lanes of bounded size and stored
as matrices; queries are stored in small blocks.  A query block meets the lane
of the longest vectors first, which sets the score that others must beat.  It
then meets only lanes whose longest vector can still beat it.

Within a lane the vectors are turned into the directions in which they vary
most (a singular value decomposition).  The products are summed direction by
direction; by the Cauchy-Schwarz inequality the rest of a product is at most
the product of the lengths that are left, so most pairs are given up after a
few directions.  Whatever is left is scored exactly in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace

LANE_BYTES = 8 << 20  # vectors of one lane, and the sample that sets the directions
QUERY_ROWS = 512
STEP = 4096  # candidates compared at once
PAIRS = 1 << 16  # pairs scored exactly at once
ROUNDING = 1e-9  # error allowed for in sums of floats, as a share of the vectors' lengths
NOTHING = np.iinfo(np.int64).min
PACKED = "part int, piece int, reach double, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector, norm) with every component x as floor(scale * x); unsound vectors are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )
    return rows.withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter lists are filled up with zeros."""
    cuts = np.asarray(column.offsets, np.int64)
    sizes = np.diff(cuts)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.asarray(column.values, np.float64)[cuts[0] : cuts[-1]]
    return out


def _packed(rows: DataFrame, parts: int, width: int, most: int) -> DataFrame:
    """Vectors in ``parts`` ranges of falling length, stored as matrices of at most ``most`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        for at in range(0, table.num_rows, most):
            piece = table.slice(at, most).combine_chunks()
            vectors = _matrix(piece["vector"].chunk(0), width)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([piece["part"][0].as_py()], pa.int32()),
                    "piece": pa.array([at // most], pa.int32()),
                    "reach": [piece["norm"][0].as_py()],
                    "ids": [np.asarray(piece["vec_id"], np.int64).tobytes()],
                    "vectors": [vectors.tobytes()],
                }
            )

    order = [F.desc("norm"), F.asc("vec_id")]
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).mapInArrow(run, PACKED)


def _unpacked(row: Row | dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.float64).reshape(-1, width)


def _rows(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """One row for each query and vector found."""
    owners = np.repeat(query_ids, ids.size // max(1, len(query_ids)))
    real = scores.ravel() != NOTHING
    return pa.RecordBatch.from_arrays([pa.array(x.ravel()[real]) for x in (owners, ids, scores)], ["query_id", "vec_id", "score"])


class Best:
    """The best ``k`` (score, vector id) found so far for each query; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NOTHING)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched, row = np.unique(query, return_inverse=True)
        k = self.scores.shape[1]
        row = np.concatenate([row, np.repeat(np.arange(len(touched)), k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -1 - scores, row))  # -1 - score turns the order of all longs without overflow
        row = row[order]
        first = np.searchsorted(row, np.arange(len(touched)))
        kept = order[np.arange(len(row)) - first[row] < k]
        self.scores[touched], self.ids[touched] = scores[kept].reshape(-1, k), ids[kept].reshape(-1, k)


def exact_scores(one: np.ndarray, two: np.ndarray, largest: float) -> np.ndarray:
    """Row by row inner products of whole numbers; those beyond a long become the nearest long."""
    if largest < 1 << 52:
        return np.einsum("ij,ij->i", one, two).astype(np.int64)
    limits = np.iinfo(np.int64)
    sums = [sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for x, y in zip(one, two, strict=True)]
    return np.array([min(max(s, limits.min + 1), limits.max) for s in sums], np.int64)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, directions: np.ndarray, least: np.ndarray, k: int) -> Best:
    """The best ``k`` of ``vectors`` for every query, leaving out scores below ``least`` and the query's own row.

    ``vectors`` are sorted by falling length.
    """
    best, width = Best(len(queries), k), queries.shape[1]
    steps = sorted({ceil(width / 8), ceil(width / 4), ceil(width / 2), width})
    turned = queries @ directions
    left = {at: np.linalg.norm(turned[:, at:], axis=1) for at in [0, *steps]}
    for start in range(0, len(vectors), STEP):
        block, block_ids = vectors[start : start + STEP], ids[start : start + STEP]
        other = block @ directions
        longest = np.linalg.norm(block[0])
        slack = ROUNDING * (1 + left[0] * longest)
        beat = np.maximum(least, best.scores[:, -1])
        floor = np.where(beat == NOTHING, -np.inf, beat - slack)
        open_ = np.flatnonzero(left[0] * longest >= floor)
        if not len(open_):
            break  # no later vector is longer
        floor, sums, at = floor[open_, None], np.zeros((len(open_), len(block))), 0
        if (beat[open_] == NOTHING).any() and len(block) > k:
            # Nothing to beat yet: the k-th best of this block, the query's own row aside.
            sums += turned[open_] @ other.T
            sums[query_ids[open_, None] == block_ids] = -np.inf
            floor = np.maximum(floor, np.partition(sums, -k, axis=1)[:, -k, None] - 2 * slack[open_, None])
            close = sums >= floor
        else:
            for to in steps:
                sums += turned[open_, at:to] @ other[:, at:to].T
                rest = left[to][open_, None] * np.linalg.norm(other[:, to:], axis=1)
                close, at = sums + rest >= floor, to
                if np.count_nonzero(close) < close.size / 64:
                    break
        row, column = np.nonzero(close)
        for cut in range(0, len(row), PAIRS):
            i, j = open_[row[cut : cut + PAIRS]], column[cut : cut + PAIRS]
            apart = query_ids[i] != block_ids[j]
            i, j = i[apart], j[apart]
            scores = exact_scores(queries[i], block[j], longest * left[0].max())
            good = scores >= np.maximum(least[i], best.scores[i, -1])
            best.add(i[good], scores[good], block_ids[j[good]])
    return best


def _directions(rows: DataFrame, width: int) -> np.ndarray:
    """Orthogonal directions of falling weight, from a bounded sample; they set the speed, not the result."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(max(1, LANE_BYTES // (8 * width))).toArrow()
    vectors = _matrix(sample["vector"].combine_chunks(), width)
    return np.linalg.svd(vectors.T @ vectors)[0]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for every query.

    Both tables have vec_id and embedding.  Components are turned into
    floor(scale * x), so scores are exact whole numbers.  Ties go to the
    smaller id; a query is not compared with rows of its own id.  Vectors that
    are NULL or hold a NULL or non-finite component take no part, shorter
    vectors count as filled up with zeros, and repeated rows stay repeated.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "inner-products")
    rows, asked = work.save("rows", whole_vectors(vectors, scale)), work.save("asked", whole_vectors(queries, scale))
    size = [F.count(F.lit(1)), F.max(F.size("vector"))]
    (count, width), (asking, asking_width) = rows.agg(*size).first(), asked.agg(*size).first()
    width = max(1, width or 0, asking_width or 0)
    most = max(1, LANE_BYTES // (8 * width))
    lanes = work.save("lanes", _packed(rows, max(1, ceil(count / most)), width, most))
    blocks = work.save("queries", _packed(asked, max(1, ceil(asking / QUERY_ROWS)), width, QUERY_ROWS))
    longest = lanes.where("part = 0 and piece = 0").first()  # one lane: LANE_BYTES at most
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shared = spark.sparkContext.broadcast((_unpacked(longest, width), _directions(rows, width)))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, vectors), directions = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, asked = _unpacked(row, width)
                best = search(asked, query_ids, vectors, ids, directions, np.full(len(asked), NOTHING), k)
                least, norms = best.scores[:, -1], np.linalg.norm(asked, axis=1)
                need = np.divide(least, norms, out=np.full(len(norms), -np.inf), where=norms > 0).min()
                out = {"query_ids": row["ids"], "queries": row["vectors"], "least": least.tobytes(), "need": need - ROUNDING * abs(need)}
                found = {"found_ids": best.ids.tobytes(), "found_scores": best.scores.tobytes()}
                yield pa.RecordBatch.from_pylist([out | found])

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = shared.value[1]
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, asked = _unpacked({"ids": row["query_ids"], "vectors": row["queries"]}, width)
                ids, vectors = _unpacked(row, width)
                best = search(asked, query_ids, vectors, ids, directions, np.frombuffer(row["least"], np.int64), k)
                yield _rows(query_ids, best.ids, best.scores)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _rows(*(np.frombuffer(row[c], np.int64) for c in ("query_ids", "found_ids", "found_scores")))

    started = work.save("started", blocks.mapInArrow(first, "query_ids binary, queries binary, least binary, need double, found_ids binary, found_scores binary"))
    parts = lanes.agg(F.max("part")).first()[0]
    # Both sides hold vectors, and the queries are repeated for every lane: far more than their files' sizes suggest, so neither is broadcast.
    meetings = (
        started.select("query_ids", "queries", "least", "need", F.explode(F.sequence(F.lit(0), F.lit(parts))).alias("part"))
        .join(lanes.where("part > 0 or piece > 0").hint("merge"), "part")
        .where("reach >= need")
        .select("query_ids", "queries", "least", "ids", "vectors")
    )
    results = "query_id long, vec_id long, score long"
    found = started.select("query_ids", "found_ids", "found_scores").mapInArrow(unpacked, results).unionByName(meetings.mapInArrow(further, results))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
