"""The byte transducer and the filter audit against plain Python."""

import random
import re
from itertools import permutations

import pyarrow as pa

from lendlake.llm import filter_audit
from lendlake.llm.text_counts import COUNTS, count_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def odd_texts(n, seed):
    rnd = random.Random(seed)
    parts = ["a", "B", "é", "#", " ", " ", "\n", "\t", "日", "x" * 9, "y" * 70, "\x85", " ", "𝄞", "Word", "word"]
    return [None, "", " ", "ab", "ab"] + ["".join(rnd.choice(parts) for _ in range(rnd.randrange(80))) for _ in range(n)]


def test_counts_match_plain_python():
    texts = odd_texts(2000, 1)
    for column in (pa.array(texts), pa.array(["zz", *texts]).slice(1), pa.array([None, None], pa.string()), pa.array([], pa.string())):
        counts = count_texts(column)
        assert list(zip(*[counts[c].tolist() for c in COUNTS], strict=True)) == [slow_counts(t) for t in column.to_pylist()]


def slow_audit(docs, labels):
    fails = {}
    for row, (i, text, _) in enumerate(docs):
        words, distinct, capitals, points, symbols = slow_counts(text)
        copy = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in docs)
        fails[row] = [words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * points, symbols > 0, copy]
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    rows, shapley = {}, {}
    for order in permutations(range(5)):
        name = "".join("ABCDE"[f] for f in order)
        for part in {d[2] or "" for d in docs}:
            left = [r for r, d in enumerate(docs) if (d[2] or "") == part]
            everyone = list(left)
            for step, f in enumerate(order, 1):
                out = [r for r in left if fails[r][f]]
                left = [r for r in left if not fails[r][f]]
                failing = [r for r in everyone if fails[r][f]]
                rows[part, name, step] = [
                    len(left), len(out), len(failing) - len(out), sum(sum(fails[r]) == 1 for r in failing),
                    sum(docs[r][0] in good for r in out), sum(docs[r][0] in toxic for r in out),
                ]
                shapley[part, f] = shapley.get((part, f), 0) + len(out)
    return {k: (*v, shapley[k[0], "ABCDE".index(k[1][k[2] - 1])]) for k, v in rows.items()}


def test_audit_matches_filters_applied_one_after_another(spark):
    rnd = random.Random(2)
    texts = odd_texts(20, 3) + [" ".join(f"w{rnd.randrange(900)}" for _ in range(130)) for _ in range(20)] + ["A B " * 70]
    docs = [(i, rnd.choice(texts), rnd.choice(["en", "de", "", None])) for i in range(150)]
    docs += [(None, texts[-1], "en"), (None, texts[-1], "en"), docs[3], docs[3]]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 160, 2)] + [(4, 1, 1), (None, 1, 1)]
    got = filter_audit.filter_interactions(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, n_words int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == slow_audit(docs, labels)


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
