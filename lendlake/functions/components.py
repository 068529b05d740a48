"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): for every linked node, the smallest node it reaches.

    Alternates two steps until the links no longer change: every node hands
    its larger neighbours to its smallest neighbour, then its smaller ones.
    Paths halve each time, so a chain of n nodes settles in about log n
    steps; there is no cap on steps.  Each step is a minimum per node and a
    join back, which Spark combines before the shuffle and splits where one
    node holds many links.  NULL ends and self-links are ignored.
    """
    work = Workspace(links.sparkSession, "components")
    a, b = F.col(left), F.col(right)
    pairs = work.save(
        "links-0",
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
    )
    state, step = None, 0
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == state or now[0] == 0:
            break
        state, step = now, step + 1
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(lowest, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        pairs = work.save(f"links-{step}", down.distinct())
        work.drop(f"links-{step - 1}")
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
