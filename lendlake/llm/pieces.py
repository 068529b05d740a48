"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

``PieceModel`` reads a model's pieces and scores through the sentencepiece
library and does the encoding itself: the symbols of many distinct words lie
in flat numpy arrays, every round finds each word's best-ranked pair, merges
its leftmost occurrences at once and compacts the arrays, until no pair is
left.  Words are cut before runs of blanks, which no merge crosses.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.word_ids import WordIds, per_text, ragged, text_slices

BLANK = "▁"  # how pieces write a blank
NONE = np.iinfo(np.int32).max
CHUNKS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceModel:
    """Ids, ranks and merges of a BPE model with byte fallback.

    Supports models that keep the text as it is, add one blank in front and
    write blanks as U+2581; raises ValueError for others.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = lib.get_piece_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(size)]
        probe = " Ａﬁ  é\té "
        if lib.decode(lib.encode(probe)) != probe or any(map(lib.is_unused, range(size))) or not all(map(lib.is_byte, self.byte_ids.tolist())):
            raise ValueError(f"{model_file}: only models that keep the text unchanged and fall back to bytes are supported")
        pieces = {n: i for i, n in enumerate(names) if not special[i]}
        if any(re.search(f"[^{BLANK}]{BLANK}", n) for n in pieces):
            raise ValueError(f"{model_file}: pieces that join two words are not supported")
        # Characters that only occur inside pieces get ids after the vocabulary's.
        chars = sorted({c for n in pieces for c in n} - pieces.keys())
        symbols = pieces | {c: size + i for i, c in enumerate(chars)}
        self.span = size + len(chars) + 1
        self.char_symbol = np.full(0x110000, self.span - 1, np.int32)
        for c, i in symbols.items():
            if len(c) == 1:
                self.char_symbol[ord(c)] = i
        self.size = size
        score = np.array([lib.get_score(i) for i in range(size)])
        rank = np.full(self.span, -1, np.int64)
        rank[np.lexsort((np.arange(size), -score))] = np.arange(size)
        found = [(symbols[n[:k]] * self.span + symbols[n[k:]], i) for n, i in pieces.items() for k in range(1, len(n)) if n[:k] in symbols and n[k:] in symbols]
        found.sort()
        self.pair_key = np.array([k for k, _ in found], np.int64)
        self.pair_piece = np.array([i for _, i in found], np.int32)
        self.pair_rank = rank[self.pair_piece].astype(np.int32)
        self.rank_piece = np.argsort(np.where(rank < 0, 2 * self.span, rank), kind="stable").astype(np.int32)
        # A piece is early if a pair it takes part in ranks before it: that
        # merge comes before the piece's next occurrence, so occurrences of
        # early pieces are merged one at a time.
        self.early = np.zeros(size, bool)
        for part in (self.pair_key // self.span, self.pair_key % self.span):
            self.early[rank[part[rank[part] > self.pair_rank]]] = True
        text = [b"" if special[i] else n.replace(BLANK, " ").encode("utf-8") for i, n in enumerate(names)]
        for b, i in enumerate(self.byte_ids.tolist()):
            text[i] = bytes([b])
        text[lib.unk_id()] = " ⁇ ".encode()
        self.text_length = np.array(list(map(len, text)), np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.leading_blank = np.array([n[:1] == BLANK for n in names])
        self.names = np.array([str(i) for i in range(size)], object)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.span + right
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each has."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        point = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol, place = self.char_symbol[point], np.arange(len(point))
        word = np.repeat(np.arange(len(words)), length)
        rank = np.full(len(point), NONE, np.int32)  # of the pair that starts here
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._ranks(symbol[inside], symbol[inside + 1])
        done_symbol, done_place = [], []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            count = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == NONE, count)
            if over.any():
                done_symbol.append(symbol[over])
                done_place.append(place[over])
                symbol, place, word, rank = symbol[~over], place[~over], word[~over], rank[~over]
                best, count = best[best != NONE], count[best != NONE]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, count))
            # Of overlapping occurrences in a row (a a a), every other one from the left.
            fresh = np.concatenate([[True], (np.diff(hit) > 1) | (word[hit[1:]] != word[hit[:-1]])])
            start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            leftmost = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
            hit = hit[np.where(self.early[rank[hit]], leftmost, (np.arange(len(hit)) - start) % 2 == 0)]
            symbol[hit] = self.rank_piece[rank[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # where the merged symbols are after compaction
            symbol, place, word, rank = symbol[keep], place[keep], word[keep], rank[keep]
            for i in (at, at[at > 0] - 1):
                inner = i[i + 1 < len(word)]
                same = word[inner] == word[inner + 1]
                rank[i] = NONE
                inner = inner[same]
                rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])
        symbol = np.concatenate(done_symbol or [np.zeros(0, np.int32)])
        place = np.concatenate(done_place or [np.zeros(0, np.int64)])
        order = np.argsort(place)
        symbol, place = symbol[order], place[order]
        word = np.repeat(np.arange(len(words)), length)[place]
        if (unknown := np.flatnonzero(symbol >= self.size)).size:  # characters without a piece: their UTF-8 bytes
            raw = [chr(c).encode("utf-8", "surrogatepass") for c in point[place[unknown]]]
            more = np.ones(len(symbol), np.int64)
            more[unknown] = list(map(len, raw))
            first = np.cumsum(more) - more
            symbol, word = np.repeat(symbol, more), np.repeat(word, more)
            symbol[ragged(first[unknown], more[unknown])] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return symbol, np.bincount(word, minlength=len(words))

    def words_of(self, text: str) -> list[str]:
        """The text with its leading blank, cut before every run of blanks."""
        if not text:
            return []
        if "  " in text or BLANK in text or text[0] == " " or text[-1] == " ":
            return CHUNKS.findall(BLANK + text.replace(" ", BLANK))
        return text.split(" ")  # a word's blank is added when it is encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of one id sequence; bytes that form no character become U+FFFD."""
        if not len(ids):
            return ""
        ids = np.asarray(ids)
        ids = ids[self.text_length[ids] > 0]  # control pieces have no text
        raw = self.text[ragged(self.text_start[ids], self.text_length[ids])].tobytes()
        if len(ids) and self.leading_blank[ids[0]]:
            raw = raw[1:]
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return raw.decode("utf-8", "each_byte")


def _sha(raw: bytes) -> str:
    return hashlib.sha256(raw).hexdigest()


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


@lru_cache(maxsize=2)
def load(model_file: str) -> tuple[PieceModel, WordIds]:
    import codecs

    codecs.register_error("each_byte", _each_byte)
    model = PieceModel(model_file)
    return model, WordIds(lambda words: model.encode_words([w if w[:1] == BLANK else BLANK + w for w in words]))


def encode_texts(texts: list[str | None], model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and how many each has; NULL counts as empty."""
    model, memo = load(model_file)
    words: list[str] = []
    sizes = []
    for text in texts:
        own = model.words_of(text or "")
        words += own
        sizes.append(len(own))
    ids, per_word = memo.ids(words)
    return ids, per_text(per_word, sizes)


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded): every whole text's piece ids and the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            model, _ = load(model_file)
            ids, counts = encode_texts(batch["text"].to_pylist(), model_file)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32())),
                pa.array([model.decode(ids[e - n : e]) for e, n in zip(ends, counts, strict=True)], pa.string()),
            ], ["doc_id", "ids", "decoded"])

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), to compare encodings without moving them.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256``
    of the decoded text in UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            model, _ = load(model_file)
            ids, counts = encode_texts(batch["text"].to_pylist(), model_file)
            names, ends = model.names[ids].tolist(), np.cumsum(counts).tolist()
            spans = list(zip(ends, counts.tolist(), strict=True))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(counts, pa.int64()),
                pa.array([_sha(",".join(names[e - n : e]).encode()) for e, n in spans]),
                pa.array([_sha(model.decode(ids[e - n : e]).encode("utf-8", "surrogatepass")) for e, n in spans]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
