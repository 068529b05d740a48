"""Training-data jobs over a folder of tables.

Each job takes a Spark session and the folder that holds
``<table>.parquet``, and returns one row per document, page, vector or
finding.  Tokenizer files come from ``tokenizer_dir``, by default the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import contamination, filter_audit, inner_products, language, page_text, perspectives, pieces, repeats, simhash, token_files, vectors
from lendlake.session import new_run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def write_corpus_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and give each one's place, length and checksum as read back."""
    path = f"{new_run_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return token_files.read_token_files(spark, path)


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each participant's side, as chat text with learning masks."""
    return perspectives.perspectives(read(spark, data_dir, "conversations"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece counts and digests of every document's ids and of the text decoded from them."""
    return pieces.piece_digests(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read(spark, data_dir, "pages"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.9 or more."""
    return vectors.near_duplicates(read(spark, data_dir, "embeddings"), min_cosine=0.9)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contamination.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that never sees a quarter of them."""
    docs = read(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order."""
    return filter_audit.filter_interactions(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return inner_products.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)
