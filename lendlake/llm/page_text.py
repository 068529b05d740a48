"""Main text of web pages, through wrappers inferred for each host.

A page is a stream of structural tags and text slots.  Repeated parts of a
stream become repeated groups.  The streams of a host are aligned one after
the other (union-free: a mismatch becomes an optional group, never a choice)
into its wrapper, a regular expression over tags and slots.  Slots carry the
containers they lie in.  Those that the wrapper finds on every page, always
with the same text, are the host's frame; the others are the page's own.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.word_ids import text_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
CONTAINERS = set("html head body main article section div nav header footer aside form ul ol dl table figure details dialog menu fieldset select button".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = set("head nav footer aside form menu dialog select button fieldset".split())
AROUND = {"form", "fieldset", "header"}  # left out, but may lie around a whole article
#: Names of containers, by class, id or role, that hint that they are no part of the article.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar nav navbar navigation menu breadcrumb breadcrumbs header footer "
    "comment comments respond reply replies disqus cookie cookies consent notice notices popup modal newsletter subscribe signup login search "
    "share sharing social related recommended widget pagination pager toolbar".split()
)
#: Words for a container as such: the word before them says what it holds ("social-links", but not "social-history").
HOLDERS = set("area bar block box button buttons container inner item items left links list outer panel posts right section slot top unit wrap wrapper".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
LONGEST_UNIT = 8  # tokens in a repeated part
LEAST_PAGES = 3  # fewer pages do not tell a host's frame from its articles
SALTS = 16  # a host's streams are aligned in so many parts, then the parts


def slots(page: str | None) -> Iterator[tuple[str, str]]:
    """(tag or "#path", text): structural tags without text, and every text slot with its containers."""
    page, at, path, text = page or "", 0, [], []
    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE:
            continue
        if (whole := "".join(text)).strip():
            yield "#" + "/".join(path), whole
        text = []
        if name not in CONTAINERS:
            yield f"<{m[2]}{name}>", ""
        elif not m[2]:
            given = re.findall(r"[a-z][a-z_-]*", " ".join(NAMES.findall(m[4])).lower())
            path.append(".".join([name, *sorted({x.strip("_-") for x in given})]))
            yield f"<{path[-1]}>", ""
        elif name in (open_names := [p.split(".")[0] for p in path]):
            del path[len(path) - 1 - open_names[::-1].index(name) :]
            yield f"</{name}>", ""
    text.append(page[at:])
    if (whole := "".join(text)).strip():
        yield "#" + "/".join(path), whole


def stream(page: str | None) -> list[list]:
    """The page's tokens as [tokens, mark] groups; mark is "+" for a repeated part, else ""."""
    out: list[list] = []
    for token, _ in slots(page):
        out.append([[token], ""])
        for n in range(1, min(LONGEST_UNIT, len(out) - 1) + 1):
            unit = [t for tokens, _ in out[-n:] for t in tokens]
            before = out[-n - 1]
            if before[1] == "+" and before[0] == unit:
                del out[-n:]
                break
            if len(out) >= 2 * n and out[-n:] == out[-2 * n : -n]:
                out[-2 * n :] = [[unit, "+"]]
                break
    return out


def align(one: list[list], two: list[list]) -> list[list]:
    """The union-free expression of both: what only one has is optional ("?", or "*" if repeated)."""
    weaker = {"": "?", "+": "*", "?": "?", "*": "*"}
    a, b = ([tuple(tokens) for tokens, _ in x] for x in (one, two))
    out: list[list] = []
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            for (tokens, m1), (_, m2) in zip(one[a1:a2], two[b1:b2], strict=True):
                marks = {m1, m2}
                repeated, optional = marks & {"+", "*"}, marks & {"?", "*"}
                out.append([tokens, "*" if repeated and optional else "+" if repeated else "?" if optional else ""])
        else:
            out += [[tokens, weaker[mark]] for tokens, mark in one[a1:a2] + two[b1:b2]]
    return out


def _hint(name: str) -> str:
    """What a container's name says that it holds, if that hints at something beside the article; else ""."""
    words = re.split("[_-]+", name)
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return words[-1] if words[-1] in LEFT_OUT_NAMES else ""


@lru_cache(maxsize=100_000)
def _place(slot: str) -> tuple[str, bool] | None:
    """The element that makes a slot part of the article ("article", "main" or none: ""), and whether
    a container around it hints otherwise; None for menus, footers, comments and the like."""
    path = [(name, {_hint(x) for x in given} - {""}) for name, *given in (p.split(".") for p in slot[1:].split("/"))]
    names = [name for name, _ in path]
    element = next((x for x in ("article", "main") if x in names), "")
    start = names.index(element) if element else len(path)
    around, inside = path[:start], path[start + 1 :]
    if any(name in LEFT_OUT - AROUND for name in names) or (not element and "header" in names):
        return None
    # A header in an article is the article's own.
    if any(name in LEFT_OUT or (hint - {"header"} and name not in ("article", "main")) for name, hint in inside):
        return None
    return element, any(name in AROUND or bool(hint and name not in ("html", "body", "main")) for name, hint in around)


def article_slots(found: set[str], frame: set[str]) -> set[str]:
    """Those of a page's slots that hold its article.

    Slots in an article or main element, or all slots if the page fills none,
    without those in menus, footers, adverts, comments and the like.  Hints
    on containers around an article only count against it if the page has
    another one.  Slots of the host's frame go, unless no other is left.
    """
    place = {p: _place(p) for p in found}
    at = lambda element, hinted: {p for p, x in place.items() if x == (element, hinted)}
    inside = (at("article", False) or at("article", True)) | (at("main", False) or at("main", True))
    if inside:
        return inside - frame or inside
    return at("", False) - frame or at("", True) - frame or at("", False) or at("", True)


def main_text(page: str | None, frame: set[str]) -> str:
    """The text in the article's slots, blocks joined by one space, references decoded."""
    found = [(path, text) for path, text in slots(page) if path[0] == "#"]
    wanted = article_slots({path for path, _ in found}, frame)
    return " ".join(" ".join(html.unescape(text).split()) for path, text in found if path in wanted).strip()


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): each host's expression over tags and slots, as JSON groups."""

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = {(h, json.dumps(own)) for h, p in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True) if (own := stream(p))}
            if found:
                yield pa.RecordBatch.from_pylist([{"host": h, "wrapper": w} for h, w in found])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, wrapper = None, None
        for batch in batches:
            for row in batch.to_pylist():
                own = json.loads(row["wrapper"])
                if (row["host"], row["salt"]) == key:
                    wrapper = align(wrapper, own)
                    continue
                if key:
                    yield pa.RecordBatch.from_pylist([{"host": key[0], "wrapper": json.dumps(wrapper)}])
                key, wrapper = (row["host"], row["salt"]), own
        if key:
            yield pa.RecordBatch.from_pylist([{"host": key[0], "wrapper": json.dumps(wrapper)}])

    schema = "host string, wrapper string"
    found = _hosted(pages).select("host", "html").mapInArrow(streams, schema).distinct()
    for salt in (F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)), F.lit(0).cast("long")):
        found = found.withColumn("salt", salt).repartition("host", "salt").sortWithinPartitions("host", "salt", "wrapper").mapInArrow(fold, schema)
    return found


def host_frames(pages: DataFrame) -> DataFrame:
    """(host, frame): the slots on every page of a host, by its wrapper, that always hold the same text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            seen: dict[tuple[str, str], list] = {}
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                own: dict[str, list[str]] = {}
                for path, text in slots(page):
                    if path[0] == "#":
                        own.setdefault(path, []).append(text)
                for path, parts in own.items():
                    digest = xxhash.xxh64_hexdigest("\n".join(parts).encode("utf-8", "replace"))
                    low, high, n = seen.get((host, path), (digest, digest, 0))
                    seen[host, path] = [min(low, digest), max(high, digest), n + 1]
            if seen:
                yield pa.RecordBatch.from_pylist([{"host": h, "path": p, "low": a, "high": b, "n": n} for (h, p), (a, b, n) in seen.items()])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                always = {t for tokens, mark in json.loads(row["wrapper"]) if mark in ("", "+") for t in tokens}
                if frame := sorted(always.intersection(row["same"])):
                    yield pa.RecordBatch.from_pylist([{"host": row["host"], "frame": json.dumps(frame)}])

    same = (
        _hosted(pages).select("host", "html").mapInArrow(texts, "host string, path string, low string, high string, n long")
        .groupBy("host", "path").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
        .where((F.col("low") == F.col("high")) & (F.col("n") >= LEAST_PAGES))
        .groupBy("host").agg(F.collect_list("path").alias("same"))
    )
    return host_wrappers(pages).join(same, "host").select("host", "wrapper", "same").mapInArrow(frames, "host string, frame string")


def _hosted(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every whole page.

    NULL or empty pages, and pages of menus and the like alone, have an empty
    text.  Pages whose url names no host share one wrapper.
    """
    kept = _hosted(pages).join(host_frames(pages), "host", "left").select("page_id", "url", "html", "frame")
    schema = pages.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            frames = (set(json.loads(frame or "[]")) for frame in batch["frame"].to_pylist())
            texts = [main_text(page, frame) for frame, page in zip(frames, batch["html"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return kept.mapInArrow(run, schema)
