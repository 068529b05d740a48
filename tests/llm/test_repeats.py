"""Repeated text against a count of every string."""

import random
from collections import Counter

import numpy as np
import pytest

from lendlake.llm import repeats, suffixes


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 2, bool)
        for i in range(len(r) - length + 1):
            if count[r[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        kept = bytes(b for b, g in zip(r, gone[1:], strict=False) if not g)
        out.append((len(r), len(r) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return out


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3, 0])
def test_matches_brute_force(spark, crowded):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdeéö ") for _ in range(rnd.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, line = text(90), text(40)
    texts = [None, "", "x" * 199, "x" * 200, "y" * 201, "ab" * 900, text(200), text(3000)]
    texts += [text(60) + shared[: rnd.randrange(150, 420)] + text(50) for _ in range(12)]
    texts += [text(30) + line + text(30) for _ in range(20)]
    texts += [texts[7][500:900] + "é" + texts[7][900:1300], texts[9], texts[9], shared + shared]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string"), crowded=crowded).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got}
    assert found == dict(enumerate(brute_force(texts, 200)))


def test_repeated_rows_and_null_ids(spark):
    text = "".join(random.Random(2).choice("abcdefgh ") for _ in range(400))
    rows = [(1, text), (1, text), (None, text[:300]), (None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(0, 0), (300, 300), (400, 400), (400, 400)]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_arrays_and_common_prefixes():
    rnd = random.Random(1)
    for alphabet in (b"a", b"ab", b"abc", bytes(range(240))):
        for size in (0, 1, 2, 7, 60, 150):
            raw = bytes(rnd.choice(alphabet) for _ in range(size))
            raw = bytes(b + 1 for b in raw * 2 + raw[:5]) + b"\0"
            text = np.frombuffer(raw, np.uint8)
            order = suffixes.suffix_array(text)
            assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
            before, length = suffixes.common_prefixes(text, order)
            for i, j in zip(order[1:].tolist(), order.tolist(), strict=False):
                n = next(k for k in range(len(raw)) if raw[i + k] != raw[j + k])
                assert (before[i], length[i]) == (j, n)
