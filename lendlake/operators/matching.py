"""Records that look the same once text is normalised: members entered
twice and catalog titles that are editions of one work; and titles keyed with typing errors.

The normal form (NFKC, full case folding, runs of non-letters/digits to one
blank, trimmed) needs Unicode normalisation, which Spark SQL lacks, so it is
one vectorised pandas UDF; grouping and pairing stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import normal_form
from lendlake.sources.tables import Tables


def member_keys(db: Tables) -> DataFrame:
    """member_id, name_key, address_key: members whose normalised name and address are not empty."""
    return (
        db.members.where(F.col("member_name").isNotNull() & F.col("member_address").isNotNull())
        .select(
            "member_id",
            normal_form(F.col("member_name")).alias("name_key"),
            normal_form(F.col("member_address")).alias("address_key"),
        )
        .where((F.col("name_key") != "") & (F.col("address_key") != ""))
    )


def duplicate_member_candidates(db: Tables) -> DataFrame:
    """Pairs of member ids with equal normalised name and address."""
    keyed = member_keys(db)
    # Only keys held by two or more members can pair; checking that first
    # keeps the self-join to the (small) groups that produce output.
    shared = keyed.groupBy("name_key", "address_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cand = keyed.join(shared.select("name_key", "address_key"), ["name_key", "address_key"])
    a = cand.select(F.col("member_id").alias("member_id_a"), "name_key", "address_key")
    b = cand.select(F.col("member_id").alias("member_id_b"), "name_key", "address_key")
    return (
        a.join(b, ["name_key", "address_key"])
        .where(F.col("member_id_a") < F.col("member_id_b"))
        .select("member_id_a", "member_id_b", "name_key", "address_key")
    )


def title_edition_groups(db: Tables) -> DataFrame:
    """Normalised titles held by two or more books, with their ISBNs."""
    keyed = db.books.where(F.col("book_title").isNotNull()).select(
        "isbn", "author", normal_form(F.col("book_title")).alias("title_key")
    ).where(F.col("title_key") != "")
    return (
        keyed.groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("editions"),
            F.array_sort(F.collect_list("isbn")).alias("isbns"),
            F.count_distinct("author").alias("authors"),
        )
        .where(F.col("editions") >= 2)
    )


def _pieces(length: Column, parts: int) -> Column:
    """Where a string of this length is cut into ``parts`` nearly equal pieces: (piece, start, size), starts from 0."""
    edge = lambda i: F.floor(i * length / parts).cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.lit(parts - 1)),
        lambda i: F.struct(i.alias("piece"), edge(i).alias("start"), (edge(i + 1) - edge(i)).alias("size")),
    )


def closest_titles(typed: DataFrame, books: DataFrame, max_errors: int = 2) -> DataFrame:
    """The catalog titles with the fewest typing errors for every distinct ``typed_title``.

    ``typed`` holds titles in normal form; book titles are brought to it.
    An error is one character too many, missing or wrong.  Returns
    typed_title, errors and isbns, the books that have so few errors; errors
    is NULL and isbns empty beyond ``max_errors``.  Missing and empty titles
    are left out.

    A catalog title is cut into one piece more than there may be errors, so a
    match holds at least one piece unchanged, moved by ``max_errors`` places
    at most.  Typed titles look up all such substrings by equality, and only
    titles that share a piece are compared.
    """
    typed = typed.where("typed_title <> ''").select("typed_title").distinct()
    titles = (
        books.select("isbn", normal_form(F.col("book_title")).alias("title")).where("title <> ''")
        .groupBy("title").agg(F.collect_set("isbn").alias("isbns"))
    )
    parts, moved = max_errors + 1, F.sequence(F.lit(-max_errors), F.lit(max_errors))
    key = lambda text, length: F.xxhash64(length, "p.piece", F.substring(text, F.col("p.start") + F.col("shift") + 1, F.col("p.size")))
    indexed = (
        titles.select("title", F.explode(_pieces(F.length("title"), parts)).alias("p")).withColumn("shift", F.lit(0))
        .select("title", key(F.col("title"), F.length("title")).alias("key"))
    )
    asked = (
        typed.withColumn("other", F.explode(F.transform(moved, lambda by: F.length("typed_title") + by))).where("other > 0")
        .withColumn("p", F.explode(_pieces(F.col("other"), parts)))
        .withColumn("shift", F.explode(moved))
        .where("p.start + shift >= 0 and p.start + shift + p.size <= length(typed_title)")
        .select("typed_title", key(F.col("typed_title"), F.col("other")).alias("key")).distinct()
    )
    pairs = asked.join(indexed, "key").select("typed_title", "title").distinct()
    close = pairs.withColumn("errors", F.levenshtein("typed_title", "title", max_errors)).where("errors >= 0")
    best = (
        close.join(titles, "title").groupBy("typed_title", "errors").agg(F.flatten(F.collect_list("isbns")).alias("isbns"))
        .groupBy("typed_title").agg(F.min(F.struct("errors", "isbns")).alias("best"))
    )
    return typed.join(best, "typed_title", "left").select(
        "typed_title", F.col("best.errors").alias("errors"), F.coalesce(F.array_sort("best.isbns"), F.array().cast("array<string>")).alias("isbns")
    )
