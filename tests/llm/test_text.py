"""Text operators against their libraries, round trips and hand-made cases."""

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import contamination, fixity, jobs, language, page_text, perspectives, pieces, simple8b, token_files

ODD = [None, "", "  ", "a  b", " x\n\n y ", "ÀÉ ça İstanbul ΣΑΣ ½ don't WE'LL 12a,b;;\x01 <|endoftext|>x", "日本語 한국어 é", "▁a ▁", "aaaaaaaaaaaaa", "🙂🙂 \xad\xa0z", "That it, that it."]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    odd = spark.createDataFrame([(100_000 + i, t, 1) for i, t in enumerate([*ODD, "long word " * 30_000])], "doc_id long, text string, ids int")
    return spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", F.lit(0).alias("ids")).unionByName(odd)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = jobs.tokenizer_file("word_bpe_49k.json", None)
    token_files.write_token_files(docs, str(tmp_path / "ids"), file, end_id=1)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start, want = Tokenizer.from_file(file), 0, {}
    for r in sorted(docs.collect()):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        want[r.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


@pytest.mark.parametrize("high", [1, 2, 200, 60_000, 1 << 33, 1 << 63])
def test_simple8b_round_trip(high):
    rng = np.random.default_rng(1)
    for size in (0, 1, 255, 256, 257, 5000):
        values = rng.integers(0, high, size, dtype=np.uint64)
        values[size // 3 : size // 3 + 2] = 2**64 - 1  # needs the escape
        words, offsets = simple8b.encode(values)
        assert (simple8b.decode(words, offsets, size) == values).all()


def test_pieces_equal_the_library(docs):
    import sentencepiece

    file = jobs.tokenizer_file("piece_bpe_32k.model", None)
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pieces.with_pieces(docs, file).collect():
        assert r.ids == library.encode(texts[r.doc_id])
        assert r.decoded == library.decode(r.ids)
    model, rng = pieces.load(file)[0], np.random.default_rng(0)
    for _ in range(500):
        ids = rng.integers(0, 600, 6)
        assert model.decode(ids) == library.decode(ids.tolist())


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (2, " 12 !", "x"), (3, "", "x")], "doc_id long, text string, score string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, language.train(odd.withColumn("lang", F.lit("en")))).collect()} == {("und", 0.0)}


def test_repeated_rows_do_not_change_the_language_model(spark):
    # Made-up texts; one id is repeated, also with another text.
    rows = [(1, "der Hund und die Katze", "de"), (1, "das Haus am See", "de"), (2, "the dog and the cat", "en"), (3, "a house by the lake", "en")]
    table = lambda copies: spark.createDataFrame(rows[:1] * copies + rows[1:], "doc_id long, text string, lang string")
    once, often = (language.train(table(copies), rows_per_language=500) for copies in (1, 400))
    assert once.languages == often.languages == ["de", "en"]
    assert np.allclose(once.weights, often.weights, atol=1e-3)


def test_every_participant_gets_the_dialogue(spark):
    # A made-up conversation.
    rows = [(1, 1, "ann", "Hi"), (1, 0, "system", "Be kind"), (1, 2, "bob", None), (1, 300, "ann", "Bye"), (2, 0, "system", "x"), (None, None, None, "?")]
    found = perspectives.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.speaker) for r in found) == [(0, "unknown"), (1, "ann"), (1, "bob")]
    ann = next(r for r in found if r.speaker == "ann")
    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [ann.text[m.start : m.end] for m in ann.masks] == ["Hi<|im_end|>\n", "Bye<|im_end|>\n"]


def test_long_dialogues_match_a_plain_rendering(spark):
    # Made-up dialogues; two speakers differ only in a character that names cannot hold.
    rnd = random.Random(12)
    who = ["system", "Ann Lee", "Ann_Lee", "bob", None, "  "]
    talks = {c: [(t if rnd.random() < 0.95 else None, rnd.choice(who), rnd.choice(["Hi", "", None, f"日 {t}"])) for t in range(n)] for c, n in ((1, 700), (2, 3), (3, 40))}
    rows = [(c, *t, 1) for c, talk in talks.items() for t in talk]
    got = {(r.conv_id, r.speaker): (r.n_turns, r.text, [r.text[m.start : m.end] for m in r.masks])
           for r in perspectives.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, speaker int")).collect()}
    want = {}
    for c, talk in talks.items():
        talk = sorted((t is not None, t or 0, (r or "").strip() or "unknown", x or "") for t, r, x in talk)
        for me in {r for _, _, r, _ in talk} - {"system"}:
            head = {r: "assistant" if r == me else r if r == "system" else "user name=" + r.replace(" ", "_") for _, _, r, _ in talk}
            text = "".join(f"<|im_start|>{head[r]}\n{x}<|im_end|>\n" for _, _, r, x in talk)
            want[c, me] = (len(talk), text, [f"{x}<|im_end|>\n" for _, _, r, x in talk if r == me])
    assert got == want


def test_page_text_is_the_article(spark):
    page = (
        '<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        '<div class="ad">Buy</div><div class="cookie-notice">We use</div><article><h1>A &amp; B</h1><p><b>One<br><p>Two  <i>th</i>ree\n</p>{}'
        '<div id="comments"><p>Nice!</p></div></article><aside>More</aside><footer>&copy;</footer>'
    )
    rows = [(i, "https://a.example/x", page.format("<p>More</p>" * i)) for i in range(5)] + [(5, None, None), (6, "b", ""), (7, "c", "plain &lt;text&gt;")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "A & B One Two three" + " More" * i for i in range(5)} | {5: "", 6: "", 7: "plain <text>"}


def _texts(spark, rows):
    return {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_pages_without_an_article_element_keep_their_text(spark):
    pages = ["<body><article><p>One</p></article><p>Menu</p>", "<body><div><p>Two</p></div>", "<main>Three</main>", "<body>Four"]
    rows = [(i + 10 * k, url, page) for k, url in enumerate(["https://a.example/x", None]) for i, page in enumerate(pages)]
    assert _texts(spark, rows) == {i + 10 * k: t for k in (0, 1) for i, t in enumerate(["One", "Two", "Three", "Four"])}


def test_containers_around_an_article_do_not_discard_it(spark):
    pages = [
        '<body><div class="content with-sidebar"><article>One</article><div class="sidebar">More</div></div>',
        '<body><form id="page"><main><h1>Two</h1><div class="has-banner"><article>three</article></div></main></form>',
        '<body><form><div>Four</div></form>',
        '<body><article>Five<div class="comments"><article>Nice!</article></div></article><div class="related"><article>Six</article></div>',
    ]
    assert _texts(spark, [(i, f"https://{i}.example/", p) for i, p in enumerate(pages)]) == {0: "One", 1: "Two three", 2: "Four", 3: "Five"}


def test_names_remove_only_what_they_say(spark):
    # Made-up pages: names that merely contain a word for menus, headers or adverts, and names that mean them.
    article = [
        '<header class="entry-header"><h1>Title</h1></header>', '<section id="social-history">One</section>', '<div class="ad-hoc-networks">two</div>',
        '<div class="social-links">Like</div>', '<div id="post-12-comments" class="comments-area">Nice!</div>', '<div class="cookie_notice wide">We use</div>',
        '<div class="related-posts">More</div>', '<div class="sidebar-right">Side</div>', '<div class="post-12">three</div>',
    ]
    assert _texts(spark, [(1, "https://a.example/x", f"<article>{''.join(article)}</article>")]) == {1: "Title One two three"}


def test_text_repeated_on_every_page_of_a_host_is_left_out(spark):
    page = '<body><div class="gdpr">We count visits</div><div class="story"><p>Story {}</p></div><div class="imprint">Made by us</div>'
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(4)] + [(4, "https://a.example/", None)]
    assert _texts(spark, rows) == {i: f"Story {i}" for i in range(4)} | {4: ""}


def test_benchmark_items_are_found_anywhere_in_a_text(spark):
    # Made-up benchmark items.
    items = [(1, "Which river flows through the old town of Varn? The slow green Lume."), (2, "Count the copper bells above the northern gate at dawn."), (3, None)]
    noise = " ".join(f"word{i}" for i in range(500))
    texts = [f"{noise} {items[0][1].upper()} {noise}", f"{items[1][1]}", noise, None, "", "Which river flows through the old town of Varn? Nobody knows.", f"{noise} {noise} {items[1][1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (6, 2)]


def test_benchmark_scores_equal_exhaustive_scoring(spark, monkeypatch):
    # Made-up benchmark items and documents that quote them, with some words left out.
    rnd = random.Random(14)
    items = [(i, " ".join(f"w{int(rnd.paretovariate(0.7)) % 400}" for _ in range(rnd.randrange(6, 40))) + "? Yes it is.") for i in range(60)]
    quote = lambda: " ".join(w for w in rnd.choice(items)[1].split() if rnd.random() < 0.97)
    texts = [" ".join(quote() for _ in range(rnd.choice([1, 1, 9]))) for _ in range(150)]

    own = {i: contamination.words(t) for i, t in items}
    frequency = {w: sum(w in ws for ws in own.values()) for ws in own.values() for w in ws}
    mean, cell = sum(map(len, own.values())) / 60, 64
    want = {}
    for i, t in items:
        weight = {w: math.log(1 + (60 - frequency[w] + 0.5) / (frequency[w] + 0.5)) * (n := own[i].count(w)) / (n + 1.2 * (0.25 + 0.75 * len(own[i]) / mean)) for w in own[i]}
        question, answer = contamination.question_and_answer(t)
        question = contamination.shingles(question)
        for d, text in enumerate(texts):
            ws = contamination.words(text)
            for at in range(0, len(ws), cell):
                passage = ws[at : at + 2 * cell]
                score = sum(x for w, x in weight.items() if w in passage) / sum(weight.values())
                held = len(question & contamination.shingles(passage)) / len(question)
                if score >= 0.6 and held >= 0.5 and len(set(answer) & set(passage)) >= 0.5 * len(set(answer)):
                    want[d, i] = max(want.get((d, i), 0), round(score, 4))

    docs, benchmark = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size, cells in ((50_000, 1 << 21), (7, 10)):
        monkeypatch.setattr(contamination, "ITEMS_PER_INDEX", size)
        monkeypatch.setattr(contamination, "CELLS", cells)
        found = contamination.benchmark_matches(docs, benchmark, least_score=0.6, least_overlap=0.5).collect()
        assert {(r.doc_id, r.item_id) for r in found} == set(want) and len(want) > 50
        assert all(abs(r.score - want[r.doc_id, r.item_id]) < 1e-3 for r in found)


def test_benchmark_without_words_matches_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    for items in ([], [(1, None), (2, " ... ")]):
        assert contamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_audit_finds_exactly_the_damaged_records(spark):
    # Made-up damage: a page changed, one grown and one lost in mid-file, one lost at a file's end, copies lost and a page added.
    rnd = random.Random(9)
    pages = [(i, f"u{i}", "x" * (i % 50)) for i in range(2500)] + [(None, None, None)] * 5 + [(None, "v", str(i)) for i in range(20)] + [(30, "again", "y")] * 3
    replica = [p for p in pages if p[0] not in (1200, 1999)] + [(9000, "new", "")]
    replica[77], replica[400] = (77, "u77", "y" * 27), (400, "u400", "longer " * 100)
    replica.remove((None, None, None)), replica.remove((30, "again", "y")), replica.remove((None, "v", "7"))
    rnd.shuffle(replica)
    table = lambda rows: fixity.records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = [(r.page_id or -1, r.copies, r.damage) for r in fixity.audit(table(pages), table(replica)).collect()]
    assert sorted(found) == [
        (-1, 1, "missing"), (-1, 1, "missing"), (30, 1, "missing"), (77, 1, "changed"), (400, 1, "changed"), (1200, 1, "missing"), (1999, 1, "missing"), (9000, 1, "extra"),
    ]
    rnd.shuffle(pages)
    assert fixity.audit(table(pages), table(sorted(pages, key=str))).count() == 0
    assert fixity.audit(table([]), table([])).count() == 0
    assert fixity.audit(table(pages[:2]), table([])).count() == 2


def test_tokenizer_folder_comes_from_the_environment():
    assert jobs.tokenizer_file("x", None) == os.path.join(os.environ["TOKENIZER_DIR"], "x")
