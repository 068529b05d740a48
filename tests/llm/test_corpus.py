"""Stages of the training corpus on made-up documents."""

import random

import corpus_pipeline


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_repeated_rows_and_missing_ids_keep_one_document(spark, sf0001):
    rnd = random.Random(3)
    a, b, c, d = (" ".join(f"word{rnd.randrange(10_000)}" for _ in range(80)) for _ in range(4))
    docs = _documents(spark, [(7, a), (7, a), (None, b), (None, b), (None, c), (9, c), (4, c), (5, d)])
    one = corpus_pipeline.one_of_each_group(spark, docs, sf0001)
    want = sorted([(7, a), (0, b), (4, c), (5, d)])
    assert sorted((r.doc_id or 0, r.text) for r in one.collect()) == want
    assert sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.without_repeats(spark, one, sf0001).collect()) == want


def test_benchmark_items_are_found_in_documents_without_an_id(spark, sf0001):
    item = next(r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect() if r.text and len(r.text) > 40)
    docs = _documents(spark, [(None, item), (None, "clean"), (1, item), (1, "clean too")])
    assert sorted(r.text for r in corpus_pipeline.without_benchmark(spark, docs, sf0001).collect()) == ["clean", "clean too"]
