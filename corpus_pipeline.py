"""From raw documents to a clean training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of ``documents``; the last returns their piece ids.
``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace
from lendlake.llm import contamination, jobs, language, pieces, repeats, simhash


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in a language; NULL, empty and letterless texts go."""
    found = language.predict(docs, language.train(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the smallest id, or any if none has an id."""
    # Written, so that a row keeps its number however often it is read.
    rows = Workspace(spark, "rows").save("numbered", docs.withColumn("_row", F.monotonically_increasing_id()))
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; documents with nothing left go."""
    found = repeats.remove_repeats(docs, length=200)
    # A cut may fall inside a character; what remains of it is dropped.
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return found.withColumn("text", text).where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    # Equal texts leak alike, so the text is the key: ids may be missing or repeated.
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    leaked = contamination.benchmark_matches(keyed.select(F.col("_text").alias("doc_id"), "text"), jobs.read(spark, data_dir, "benchmark"))
    return keyed.join(leaked.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document's whole text."""
    return pieces.with_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model", None)).select("doc_id", "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated text", without_repeats),
    ("benchmark", without_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    work = Workspace(spark, "corpus")
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
