"""Merkle fixity audit of WARC archives.

An archive is a table of records in files, each at an offset.  Records are
hashed, then ordered ranges of offsets, files, groups of files and the whole
archive.  Two replicas with equal roots are equal; otherwise only branches
whose hashes differ are followed down.  A record lost in mid-file shifts all
that follow, so the records of differing branches are matched by page and
content, not by offset: what only moved is intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace

RANGE_BITS = 20  # a lowest node covers 1 MiB of a file
FILE_GROUPS = 256
UNNUMBERED_FILES = 4096  # pages without an id are dealt over so many files by content
SCHEMA = "file string, offset long, length long, page_id long, copies long, damage string"


def records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """WARC response records of (page_id, url, html): file, offset, length, page_id, digest, copies.

    Files hold ``pages_per_file`` consecutive page ids in order; ``digest`` is
    the SHA-256 of the record's bytes.  Equal records lie one after the other
    and are one row with their number of ``copies`` and the first one's offset.
    Only digests and lengths are moved, never the pages.  A NULL url or html is
    written as empty; pages without an id go to files of their own.
    """
    body = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    head = F.encode(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col("url").cast("string"), F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    ), "UTF-8")
    record = F.concat(head, body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    hashed = (
        pages.select(F.col("page_id").cast("long").alias("page_id"), F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
        .groupBy("page_id", "digest", "length").agg(F.count(F.lit(1)).alias("copies"))
    )
    unnumbered = F.concat(F.lit("unnumbered-"), F.pmod(F.xxhash64("digest"), F.lit(UNNUMBERED_FILES)).cast("string"))
    file = F.concat(F.lit("pages-"), F.coalesce(F.floor(F.col("page_id") / pages_per_file).cast("string"), unnumbered), F.lit(".warc"))
    before = Window.partitionBy("file").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("file", file).select(
        "file", F.coalesce(F.sum(F.col("length") * F.col("copies")).over(before), F.lit(0)).alias("offset"), "length", "page_id", "digest", "copies"
    )


def _parents(level: DataFrame, parent: Column) -> DataFrame:
    """One node for each ``parent`` of the level below, hashed from its children in order."""
    children = F.sort_array(F.collect_list(F.struct("place", "node", "digest")))
    lines = F.transform(children, lambda x: F.concat_ws(" ", x["node"], x["digest"]))
    return (
        level.groupBy("file", F.col("parent").alias("_node"))
        .agg(F.min("place").alias("place"), F.sha2(F.array_join(lines, "\n"), 256).alias("digest"))
        .select("file", "place", F.col("_node").alias("node"), "digest", parent.alias("parent"))
    )


def _tree(work: Workspace, name: str, archive: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels from the root down to the ranges, each with parent, node and digest, and the records with their range."""
    range_ = F.concat_ws("/", "file", F.lit("range"), F.shiftright("offset", RANGE_BITS).cast("string"))
    leaves = work.save(f"{name}-records", archive.withColumn("parent", range_))
    level = leaves.select(
        "file", F.col("offset").alias("place"), F.concat_ws("/", "file", F.col("offset").cast("string")).alias("node"),
        F.concat_ws(" ", "digest", F.col("copies").cast("string")).alias("digest"), "parent",
    )
    levels = []
    group = F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)).cast("string")
    for part, parent in (("ranges", F.col("file")), ("files", group), ("groups", F.lit("archive")), ("root", F.lit(""))):
        level = work.save(f"{name}-{part}", _parents(level if part in ("ranges", "files") else level.withColumn("file", F.lit("")), parent))
        levels.append(level)
    return levels[::-1], leaves


def audit(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, length, page_id, copies, damage) of every record that two archives do not share.

    Both have the columns of ``records``.  ``damage`` is "missing" (not in the
    replica), "extra" (only there) or "changed": one content of a page is
    missing and one other is there instead, as many times.  ``copies`` counts
    the equal records that a row stands for.  Records that only moved are no
    damage.  Equal roots, those of empty archives too, give no row.
    """
    work = Workspace(archive.sparkSession, "fixity")
    (ours, our_records), (theirs, their_records) = _tree(work, "archive", archive), _tree(work, "replica", replica)
    wrong = None
    for depth, (a, b) in enumerate(zip(ours, theirs, strict=True)):
        if wrong is not None:  # only below nodes that differ
            a, b = (x.join(wrong, "parent", "left_semi") for x in (a, b))
        found = a.alias("a").join(b.alias("b"), F.col("a.node") == F.col("b.node"), "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
        wrong = work.save(f"differing-{depth}", found.select(F.coalesce("a.node", "b.node").alias("parent")))
        if wrong.isEmpty():
            return archive.sparkSession.createDataFrame([], SCHEMA)
    place = F.struct("file", "offset", "length")
    below = [x.join(wrong, "parent", "left_semi").select("page_id", "digest", place.alias("place"), (F.col("copies") * sign).alias("copies"))
             for x, sign in ((our_records, 1), (their_records, -1))]
    # Contents that both sides hold as often cancel out, wherever they lie.
    contents = work.save("contents", below[0].unionByName(below[1]).groupBy("page_id", "digest").agg(
        F.sum("copies").alias("copies"), F.coalesce(F.min(F.when(F.col("copies") > 0, F.col("place"))), F.min("place")).alias("place")
    ).where("copies != 0"))
    swapped = contents.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("left")).where("page_id is not null and n = 2 and left = 0")
    damage = F.when(F.col("n").isNotNull(), "changed").when(F.col("copies") > 0, "missing").otherwise("extra")
    return (
        contents.join(swapped, "page_id", "left").where("n is null or copies > 0")
        .select("place.*", "page_id", F.abs("copies").alias("copies"), damage.alias("damage"))
    )
