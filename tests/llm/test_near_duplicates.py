"""SimHash and vector near-duplicates against brute force over all pairs."""

import math
import random

import numpy as np
import xxhash

from lendlake.llm import buckets, simhash, vectors
from tests.test_components import union_find


def components(ids, links):
    root = union_find(links)
    low = {}
    for i, r in root.items():
        low[r] = min(low.get(r, i), i)
    return {i: low[root[i]] if i in root else i for i in ids}


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)  # so that groups are cut into blocks
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("Ab cde f Ghij é öl x".split()) + str(rnd.randrange(40)) for _ in range(400)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "One  two", "x y z", *base]
    for t in base * 12:  # near copies: one word in 400 changes
        words = t.split(" ")
        words[rnd.randrange(400)] = "changed"
        texts.append(" ".join(words))
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = components(prints, links)
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len({c for _, c in got.values()}) < len(rows) / 3


def test_simhash_of_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_close_pairs_finds_every_pair():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 64, 500, dtype=np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64))
    found = {(int(i), int(j)) for x, y in simhash.close_pairs(a, b, 3) for i, j in zip(x, y, strict=True)}
    assert found == {(i, i) for i in range(500)}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [centres[i % 40] + rng.normal(size=16) * 0.12 for i in range(400)]
    rows += [rows[0]] * 30 + [np.zeros(16), np.full(16, np.nan), np.full(16, np.inf), rng.normal(size=3)]
    values = [(i, [float(x) for x in r], 1) for i, r in enumerate(rows)]
    values += [(900, None, 1), (901, [], 2), (902, [1.0, None], 3)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(values, "vec_id long, embedding array<double>, key int")).collect()}
    assert len(got) == len(values)

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    sound = {i: v for i, v, _ in values[:430]}
    links = [(a, b) for a in sound for b in sound if a < b and cosine(sound[a], sound[b]) >= 0.9]
    degree = {i: 0 for i, _, _ in values}
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    assert all(got[i].n_links <= degree[i] for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(degree.values())
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert got[0].n_links >= 30 and got[429].component_id == got[0].component_id
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (430, 431, 432, 433, 900, 901, 902))


def test_merge_labels():
    label = np.arange(6)
    buckets.merge_labels(label, np.array([5, 4, 1]), np.array([4, 3, 0]))
    assert label.tolist() == [0, 0, 2, 3, 3, 3]
