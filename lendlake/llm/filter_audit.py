"""What each document filter removes, alone and behind the others, in every order.

A filter's use depends on its place: what an earlier filter removed is no
longer there to remove.  Every document gets the letters of the filters that
it fails.  Documents with the same letters fare alike in every order, so they
are counted first, and the orders are applied to the counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.text_counts import with_counts

#: Filters by letter: when a document fails each, from its counts.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, fails): the letters of the filters that each document fails, in order.

    A NULL text counts as empty.  A document is a copy if a smaller doc_id has
    the same text; documents without an id are never copies, and rows that
    share an id are not copies of each other.
    """
    texts = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Digests and their smallest ids are joined on the id, so a text that many documents share is no hot key.
    counted = with_counts(texts.withColumn("digest", F.unhex(F.sha2("text", 256))))
    firsts = texts.groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    marked = counted.join(firsts.withColumn("_first", F.lit(True)), ["doc_id", "digest"], "left")
    marked = marked.withColumn("is_copy", F.col("doc_id").isNotNull() & F.col("_first").isNull())
    letters = [F.when(F.expr(fails), F.lit(letter)).otherwise("") for letter, fails in FILTERS.items()]
    return marked.select("doc_id", "lang", F.concat(*letters).alias("fails"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step, with what that step does.

    ``part`` is the language, empty where it is NULL.  ``labels`` has quality
    and toxic marks by doc_id; a document marked twice counts once, with any
    mark it has.  ``shapley`` sums what the step's filter removes over all
    orders.  No documents give no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    groups = (
        failed_filters(docs)
        .join(marks, "doc_id", "left")
        .groupBy(F.coalesce("lang", F.lit("")).alias("part"), "fails")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (
        groups.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("letter", F.substring("filter_order", F.col("step"), 1))
        .withColumn("before", F.expr("substring(filter_order, 1, step - 1)"))
        .withColumn("gone", F.expr("translate(before, fails, '') <> before"))
        .withColumn("hit", F.expr("contains(fails, letter)"))
    )
    gone, hit = F.col("gone"), F.col("hit")
    total = lambda where, what="n": F.sum(F.when(where, F.col(what)).otherwise(0))
    # Of all orders, a document's failed filters each come first in an equal share.
    share = F.expr(f"n * {factorial(len(FILTERS))} div length(fails)")
    return (
        steps.withColumn("share", F.when(hit, share).otherwise(0))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(~gone & ~hit).alias("kept"),
            total(~gone & hit).alias("removed"),
            total(gone & hit).alias("redundant"),
            total(F.col("fails") == F.col("letter")).alias("unique_fails"),
            total(~gone & hit, "good").alias("good_lost"),
            total(~gone & hit, "toxic").alias("toxic_lost"),
            F.sum("share").alias("shapley"),
        )
    )
