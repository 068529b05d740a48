"""Token-id files: a corpus as one long sequence of ids, packed with Simple-8b.

A file set is a folder of Parquet files.  Each row is a slice of consecutive
documents in ascending id order:

- ``shard``, ``first``: the range-sorted part it belongs to, and how many ids
  of that part come before it;
- ``doc_ids``, ``lengths``: its documents and their numbers of ids;
- ``offsets``, ``words``: per-block offsets and packed words (see ``simple8b``),
  both little-endian.

Spark commits the files, so a lost executor or a repeated task leaves no
partial slice behind, and any store that Spark writes to will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm import simple8b
from lendlake.llm.word_ids import WordIds, per_text, text_slices

SLICES = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<long>, offsets binary, words binary"
END = b" "  # stands for the end id; no word holds a space


# Printable ASCII and Latin-1 letters: one lower-case form each, unchanged by
# NFC, so the tokenizer's pieces of such words can be told without it.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# Byte-level vocabularies write bytes without a printable Latin-1 form as U+0100 and up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(_UNPRINTABLE)}


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str, end_id: int) -> WordIds:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenize = tokenizer.model.tokenize
    known: dict[str, list[int]] = {}

    def piece_ids(piece: str) -> list[int]:
        if (ids := known.get(piece)) is None:
            written = piece if piece.isascii() else piece.encode("utf-8").decode("latin-1").translate(BYTE_CHARS)
            ids = known[piece] = [t.id for t in tokenize(written)]
        return ids

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(known) > 250_000:
            known.clear()
        rows, other = [], []
        for raw in words:
            word = raw.decode("utf-8")
            if raw == END:
                rows.append([end_id])
            elif raw.isalpha():
                rows.append(piece_ids(word.lower()))
            elif raw[:-1].isalpha() and raw[-1:] in b".,":
                rows.append(piece_ids(word[:-1].lower()) + piece_ids(word[-1]))
            elif PLAIN.fullmatch(word) and "<|" not in word:
                pieces = PIECES.findall(word.lower())
                rows.append(piece_ids(pieces[0]) if len(pieces) == 1 else [i for p in pieces for i in piece_ids(p)])
            else:
                other.append((len(rows), word))
                rows.append([])
        for (at, _), found in zip(other, tokenizer.encode_batch([w for _, w in other], add_special_tokens=False), strict=True):
            rows[at] = found.ids
        return np.fromiter(chain.from_iterable(rows), np.int32), np.fromiter(map(len, rows), np.int64, len(rows))

    return WordIds(encode, limit=600_000)


def words_of(text: str | None) -> list[bytes]:
    """The text's words as UTF-8, cut at ASCII white space.

    The tokenizer drops white space and never joins what it separates, and it
    lower-cases, so encoding word by word gives the whole text's ids.  A text
    that may spell a special token keeps its case.
    """
    raw = (text or "").encode("utf-8", "replace")
    return (raw if b"<|" in raw else raw.lower()).split()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids, each document followed by ``end_id``.

    ``tokenizer_file`` is a lower-casing tokenizer of the tokenizers library
    whose pre-tokenizer drops white space.  A NULL text counts as empty.
    NULL ids sort first; repeated ids keep one entry for each row.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, first, shard = _word_ids(tokenizer_file, end_id), 0, TaskContext.get().partitionId()
        for batch in text_slices(batches):
            words: list[bytes] = []
            sizes = []
            for text in batch["text"].to_pylist():
                own = words_of(text)
                words += own
                words.append(END)
                sizes.append(len(own) + 1)
            ids, per_word = memo.ids(words)
            packed, offsets = simple8b.encode(ids.astype(np.uint64))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first": [first], "n_ids": [len(ids)],
                "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([per_text(per_word, sizes)], pa.list_(pa.int64())),
                "offsets": [offsets.astype("<u4").tobytes()], "words": [packed.astype("<u8").tobytes()],
            })
            first += len(ids)

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(slices, SLICES).write.mode("errorifexists").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<u4"), row["n_ids"])
                data = memoryview(ids.astype("<u4").tobytes())
                lengths = np.asarray(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["first"] + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths, strict=True)], pa.int64()),
                })

    slices = spark.read.schema(SLICES).parquet(path)
    found = slices.mapInArrow(documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row for each range-sorted part, however large the corpus.
    before = slices.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    return found.join(before, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
