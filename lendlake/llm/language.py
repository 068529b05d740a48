"""Language identification with n-gram presence kernels.

A text is the set of its character n-grams of 1 to 4 characters (lower case,
anything but letters as a blank), hashed into a fixed number of slots.  The
kernel of two texts is the number of slots they share over the geometric mean
of their numbers of slots.  Kernels with a few landmark texts (Nyström) give
each text its features, and one-versus-rest ridge regression on them scores
every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace
from lendlake.llm.word_ids import text_slices

SLOTS = 1 << 15
LONGEST = 4  # characters in the longest n-grams
UNKNOWN = "und"
SLICE_BYTES = 2 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: 0 for anything but a letter, else a number spread over 32 bits."""
    point = np.arange(0x110000, dtype=np.uint32)
    letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    return np.where(letter, (point + 1) * np.uint32(2654435761), 0).astype(np.uint32)


def presence(texts: list[str | None]) -> np.ndarray:
    """A row of SLOTS booleans for each text; all False for a text without letters."""
    lower = [(t or "").lower() for t in texts]
    point = np.frombuffer((" ".join(lower) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lower])
    char = _letters()[point]
    keep = np.ones(len(char), bool)  # runs of other characters are one blank
    keep[1:] = (char[1:] > 0) | (char[:-1] > 0)
    char, row = char[keep], row[keep]
    found = np.zeros((len(texts), SLOTS), bool)
    gram = np.zeros(len(char), np.uint32)
    for n in range(1, LONGEST + 1):
        gram = gram[: len(char) - n + 1] * np.uint32(0x9E3779B1) + char[n - 1 :]
        slot = (gram ^ np.uint32(n * 0x05EBCA6B)) * np.uint32(0xC2B2AE35) >> np.uint32(17)
        start = row[: len(slot)]
        whole = (start == row[n - 1 :]) & (gram != 0)
        found[start[whole], slot[whole]] = True
    found[np.bincount(row, char > 0, len(texts)) == 0] = False
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # SLOTS x languages: landmark kernels times their coefficients

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        found = presence(texts)
        size = found.sum(axis=1)
        values = found.astype(np.float32) @ self.weights / np.sqrt(np.maximum(size, 1))[:, None]
        best = values.argmax(axis=1)
        score = np.clip((values[np.arange(len(best)), best] + 1) / 2, 0, 1).astype(float)
        score[size == 0] = 0
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, size, strict=True)], score


def train(labelled: DataFrame, rows_per_language: int = 200, landmarks_per_language: int = 64, ridge: float = 0.1, seed: int = 7) -> LanguageModel:
    """Fit on (doc_id, text, lang): at most ``rows_per_language`` whole texts of each language.

    The rows are those with the smallest hashes of their ids, so the same
    table gives the same model; repeated rows count once.  Rows without a language or letters are left
    out; a table without any usable row gives a model that answers ``und``.
    """
    labelled = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.withColumn("said", F.xxhash64("text"))  # an id may be repeated with other texts
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "said")
    chosen = (
        labelled.where("lang is not null and doc_id is not null and text is not null").select("doc_id", "lang", "said")
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language)
        .select("doc_id", "lang", "said").distinct().withColumn("n", F.row_number().over(order))
    )
    # Written first, so that Spark knows its size and need not shuffle the texts to join it.
    chosen = Workspace(labelled.sparkSession, "languages").save("sample", chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            packed = np.packbits(presence(batch["text"].to_pylist()), axis=1)
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["n"], pa.array([r.tobytes() for r in packed])], ["lang", "n", "slots"])

    sample = labelled.join(chosen, ["doc_id", "lang", "said"]).select("lang", "n", "text").mapInArrow(run, "lang string, n int, slots binary")
    sample = sample.dropDuplicates(["lang", "n"]).collect()
    sample = sorted((r.lang, r.n, r.slots) for r in sample if any(r.slots))
    if not sample:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS, 1), np.float32))
    languages = sorted({lang for lang, _, _ in sample})

    def unit(rows: list) -> np.ndarray:
        x = np.unpackbits(np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
        return x / np.sqrt(x.sum(axis=1, keepdims=True))

    marks = unit([r for r in sample if r[1] <= landmarks_per_language] or sample[:1])
    kernel = np.concatenate([unit(sample[i : i + 256]) @ marks.T for i in range(0, len(sample), 256)]).astype(np.float64)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    to_features = vectors[:, keep] / np.sqrt(values[keep])  # the landmarks' kernel to the power -1/2
    features = kernel @ to_features
    target = np.array([[1.0 if lang == r[0] else -1.0 for lang in languages] for r in sample])
    coefficients = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, (marks.T @ (to_features @ coefficients)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from each whole text alone.

    A text that is NULL, empty or without a letter is ``und`` with score 0.
    Columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            languages, score = model.score(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)
