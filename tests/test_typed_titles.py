"""Matching titles with typing errors, against the edit distance of every pair. All titles are made up."""

import random

from lendlake.functions.columns import normalize_text
from lendlake.operators.matching import closest_titles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def damaged(rnd, title):
    for _ in range(rnd.randrange(4)):
        at = rnd.randrange(len(title) + 1)
        title = rnd.choice([title[:at] + rnd.choice("aeé ") + title[at:], title[:at] + title[at + 1 :], title[:at] + "x" + title[at + 1 :]])
    return title


def test_closest_titles_match_all_distances(spark):
    rnd = random.Random(9)
    words = ["The", "sea", "Été", "of", "a", "Night", "日本", "go", "x"]
    books = [(f"B{i}", " ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 5)))) for i in range(120)]
    books += [("B900", "The Sea, of:  night!"), ("B901", "the sea of night"), ("B902", None), ("B903", " - "), ("B904", "x"), ("B905", "ab")]
    typed = [normalize_text(damaged(rnd, t)) for _, t in books if t and t.strip(" -") for _ in range(3)] + ["", None, "q", "zz", "far from all of them"]
    got = closest_titles(
        spark.createDataFrame([(t, 1) for t in typed], "typed_title string, title int"), spark.createDataFrame(books, "isbn string, book_title string")
    ).collect()
    forms = [(i, normalize_text(t)) for i, t in books if normalize_text(t)]
    want = {}
    for t in {t for t in typed if t}:
        near = [(distance(t, f), i) for i, f in forms]
        least = min(near)[0]
        want[t] = (least, sorted(i for d, i in near if d == least)) if least <= 2 else (None, [])
    assert len(got) == len(want) and {r.typed_title: (r.errors, r.isbns) for r in got} == want
    assert {e for e, _ in want.values()} == {0, 1, 2, None}
