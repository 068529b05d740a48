"""Documents that contain benchmark items.

The items form an inverted index with BM25 impacts, scaled so that a passage
holding all of an item's words scores 1.  Every passage of every document
queries it.  Items are stored in blocks, and a word's posting list keeps its
largest impact in each block (block-max WAND).  An item cannot reach the
threshold through its most common words alone, so their long lists are passed
over at first: only blocks that the other words' maxima lift far enough are
scored exactly, with all words.  Whatever reaches the threshold is verified on
words: five-word shingles of the question, and the words of the answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace
from lendlake.llm.word_ids import ragged, text_slices

ITEMS_PER_INDEX = 50_000  # items in one index; more items make more indexes, with the same weights
BLOCK = 8  # items that share their maxima
CELLS = 1 << 21  # passages times blocks whose bounds are summed at once
SHINGLE = 5
K1, B = 1.2, 0.75
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for chunk in (text or "").split() if (w := _bare(chunk.lower()))]


def _bare(chunk: str) -> str:
    if chunk.isalnum():
        return chunk
    return re.sub(r"^\W+|\W+$", "", chunk)


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """An item's question and answer: cut after its last question mark, or else before its last sentence."""
    text = (text or "").strip()
    cut = text.rfind("?") + 1
    if not cut or not words(text[cut:]):
        ends = [m.end() for m in re.finditer(r"[.!?]\s+", text)]
        cut = ends[-1] if ends else len(text)
    return words(text[:cut]), words(text[cut:])


def shingles(of: list[str]) -> set[tuple[str, ...]]:
    return {tuple(of[i : i + SHINGLE]) for i in range(max(1, len(of) - SHINGLE + 1))} if of else set()


@lru_cache(maxsize=10_000)
def _parts(text: str) -> tuple[set[tuple[str, ...]], set[str]]:
    """An item's shingles of the question and words of the answer."""
    question, answer = question_and_answer(text)
    return shingles(question), set(answer)


class Terms(dict):
    """Term number of a raw word; words outside the index get the number ``none``."""

    def __init__(self, vocabulary: dict[str, int], limit: int = 500_000):
        super().__init__()
        self.vocabulary, self.none, self.limit = vocabulary, len(vocabulary), limit

    def __missing__(self, chunk: str) -> int:
        if len(self) > self.limit:
            self.clear()
        bare = _bare(chunk.lower())
        # Chunks of punctuation alone are no words.
        number = self[chunk] = self.vocabulary.get(bare, self.none) if bare else -1
        return number


@dataclass(frozen=True)
class Statistics:
    """What BM25 weighs words by: figures of the whole benchmark, whatever index an item is in."""

    items: int
    mean_words: float
    most_words: int
    frequency: dict[str, int]  # items that hold a word


def _runs(key: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))


@dataclass
class Index:
    """Posting lists over blocks of items.

    ``lists`` holds term * blocks + block of every list part in order, and
    ``part`` where each begins in ``item`` and ``impact``.  The lists to start
    from are ``rare_block`` and ``rare_max``, those of term t at
    ``rare_start[t]`` up to ``rare_start[t + 1]``; ``need`` is the sum of
    these maxima below which no item of a block reaches ``least_score``.
    """

    item_ids: list[int | None]
    texts: list[str]
    vocabulary: dict[str, int]
    lists: np.ndarray
    part: np.ndarray
    item: np.ndarray
    impact: np.ndarray
    rare_start: np.ndarray
    rare_block: np.ndarray
    rare_max: np.ndarray
    need: np.ndarray
    least_score: float
    passage_words: int
    _terms: Terms | None = field(default=None, repr=False)

    @classmethod
    def build(cls, items: list[tuple[int, str]], of: Statistics, least_score: float) -> Index:
        """The index of items that have words, for a threshold above 0."""
        counts = [Counter(q + a) for q, a in (question_and_answer(t) for _, t in items)]
        vocabulary = {w: k for k, w in enumerate(sorted(set().union(*counts)))}
        blocks = -(-len(counts) // BLOCK)
        item = np.repeat(np.arange(len(counts)), list(map(len, counts)))
        term = np.array([vocabulary[w] for c in counts for w in c])
        times = np.array([n for c in counts for n in c.values()], float)
        frequency = np.array([of.frequency[w] for w in vocabulary], float)
        size = np.array([c.total() for c in counts], float)
        impact = np.log(1 + (of.items - frequency + 0.5) / (frequency + 0.5))[term]
        impact *= times * (K1 + 1) / (times + K1 * (1 - B + B * size[item] / of.mean_words))
        impact /= np.bincount(item, impact)[item]

        # An item's most common words, as long as they sum to half the threshold at most.
        order = np.lexsort((term, -frequency[term], item))
        total = np.cumsum(impact[order])
        first = _runs(item[order])
        common = np.empty(len(item), bool)
        common[order] = total - np.repeat(total[first] - impact[order][first], np.diff([*first, len(item)])) <= least_score / 2
        rest = np.zeros(blocks * BLOCK)
        rest[: len(counts)] = np.bincount(item[common], impact[common], minlength=len(counts))

        order = np.lexsort((item, term))
        item, impact, common = item[order], impact[order], common[order]
        key = term[order] * blocks + item // BLOCK
        part = _runs(key)
        rare = key[~common]
        begin = _runs(rare)
        return cls(
            [i for i, _ in items], [t for _, t in items], vocabulary, key[part], np.append(part, len(key)), item.astype(np.int32), impact.astype(np.float32),
            np.searchsorted(rare[begin], np.arange(len(vocabulary) + 1) * blocks), (rare[begin] % blocks).astype(np.int32),
            np.maximum.reduceat(impact[~common], begin).astype(np.float32),
            least_score - rest.reshape(blocks, BLOCK).max(axis=1) - 1e-5, least_score, 2 * max(64, of.most_words),
        )

    def _candidates(self, passage: np.ndarray, term: np.ndarray, passages: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(passage, item, score) at or above the threshold, from the distinct (passage, term) in order."""
        blocks = len(self.need)
        begin = np.searchsorted(passage, np.arange(passages + 1))
        step = max(1, CELLS // blocks)
        for lo in range(0, passages, step):
            hi = min(lo + step, passages)
            own = slice(begin[lo], begin[hi])
            start = self.rare_start[term[own]]
            n = self.rare_start[term[own] + 1] - start
            at = ragged(start, n)
            cell = np.repeat((passage[own] - lo) * blocks, n) + self.rare_block[at]
            bound = np.bincount(cell, self.rare_max[at], minlength=(hi - lo) * blocks).reshape(hi - lo, blocks)
            row, block = np.nonzero(bound >= self.need)
            for k in range(0, len(row), 8192):
                yield self._score(lo + row[k : k + 8192], block[k : k + 8192], begin, term)

    def _score(self, row: np.ndarray, block: np.ndarray, begin: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact scores of the items in each (passage, block), those at or above the threshold."""
        n = begin[row + 1] - begin[row]
        key = term[ragged(begin[row], n)] * len(self.need) + np.repeat(block, n)
        pair = np.repeat(np.arange(len(row)), n)
        at = np.minimum(np.searchsorted(self.lists, key), len(self.lists) - 1)
        held = self.lists[at] == key
        at, pair = at[held], pair[held]
        n = self.part[at + 1] - self.part[at]
        posting = ragged(self.part[at], n)
        score = np.bincount(np.repeat(pair, n) * BLOCK + self.item[posting] % BLOCK, self.impact[posting], minlength=len(row) * BLOCK)
        found = np.flatnonzero(score >= self.least_score)
        return row[found // BLOCK], block[found // BLOCK] * BLOCK + found % BLOCK, score[found]

    def matches(self, texts: list[str | None], least_overlap: float) -> list[tuple[int, int, float, float, float]]:
        """(text, item id, score, question overlap, answer overlap), the best passage of each text and item."""
        if self._terms is None:
            self._terms = Terms(self.vocabulary)
        own = [(t or "").split() for t in texts]
        flat = [w for ws in own for w in ws]
        term = np.fromiter(map(self._terms.__getitem__, flat), np.int64, len(flat))
        text = np.repeat(np.arange(len(own)), list(map(len, own)))
        raw = np.flatnonzero(term >= 0)  # where the words are in flat
        term, text = term[raw], text[raw]
        size = np.bincount(text, minlength=len(own))
        first_word = np.cumsum(size) - size
        step = self.passage_words // 2
        cells = -(-size // step)  # a passage is two neighbouring cells, so every item lies in one
        first_cell = np.cumsum(cells) - cells
        cell = first_cell[text] + (np.arange(len(text)) - first_word[text]) // step
        known = term < len(self.vocabulary)
        term, cell, text = term[known], cell[known], text[known]
        second = cell > first_cell[text]  # also in the passage that starts a cell earlier
        passage, term = np.divmod(np.unique(np.concatenate([cell, cell[second] - 1]) * len(self.vocabulary) + np.concatenate([term, term[second]])), len(self.vocabulary))
        cell_text = np.repeat(np.arange(len(own)), cells)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for found in self._candidates(passage, term, len(cell_text)):
            for at, item, score in zip(*(x.tolist() for x in found), strict=True):
                of = int(cell_text[at])
                begin = first_word[of] + (at - first_cell[of]) * step
                span = raw[begin : min(begin + 2 * step, first_word[of] + size[of])]
                overlap = self._overlap(item, [_bare(flat[p].lower()) for p in span.tolist()])
                if min(overlap) >= least_overlap:
                    hit = (score, *overlap)
                    best[of, item] = max(best.get((of, item), hit), hit)
        return [(of, self.item_ids[item], *hit) for (of, item), hit in best.items()]

    def _overlap(self, item: int, passage: list[str]) -> tuple[float, float]:
        """Shares of the question's shingles and of the answer's words that the passage holds."""
        question, answer = _parts(self.texts[item])
        n = min((len(s) for s in question), default=SHINGLE)
        held = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)}
        return (
            len(question & held) / len(question) if question else 1.0,
            len(answer & set(passage)) / len(answer) if answer else 1.0,
        )


def _with_words(items: DataFrame) -> DataFrame:
    """(item_id, text, words) of the distinct items that have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [q + a for q, a in map(question_and_answer, batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))], ["item_id", "text", "words"])

    return items.distinct().mapInArrow(run, "item_id long, text string, words array<string>").where("size(words) > 0")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, least_overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every document that holds an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  The
    benchmark goes to the tasks in indexes of about ``ITEMS_PER_INDEX`` items,
    and each index meets every passage; weights and passages follow from the
    whole benchmark, so the number of indexes changes no score.  Documents and
    items without words match nothing, so an empty benchmark gives no rows; a
    repeated row gives repeated matches.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    work = Workspace(spark, "benchmark")
    items = work.save("items", _with_words(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))))
    count, mean, most = items.agg(F.count(F.lit(1)), F.avg(F.size("words")), F.max(F.size("words"))).first()
    if not count:
        return spark.createDataFrame([], SCHEMA)
    vocabulary = lambda rows: rows.select(F.explode(F.array_distinct("words")).alias("word"))
    frequency = vocabulary(items).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    indexes = -(-count // ITEMS_PER_INDEX)
    if indexes > 1:
        frequency = work.save("frequency", frequency)
    found = None
    for k in range(indexes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(indexes)) == k)
        rows = [tuple(r) for r in part.select("item_id", "text").collect()]
        if not rows:
            continue
        words = frequency.join(vocabulary(part).distinct(), "word", "left_semi") if indexes > 1 else frequency
        of = Statistics(count, mean, most, {r.word: r.n for r in words.collect()})
        index = Index.build(rows, of, least_score)
        matches = docs.mapInArrow(_search(index, least_overlap), SCHEMA)
        found = matches if found is None else found.unionByName(matches)
    return found


def _search(index: Index, least_overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            ids = batch["doc_id"].to_pylist()
            rows = [(ids[of], *rest) for of, *rest in index.matches(batch["text"].to_pylist(), least_overlap)]
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run
